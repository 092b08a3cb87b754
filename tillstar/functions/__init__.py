"""Column expressions. Each takes column names and stays inside the JVM."""
