"""Dashboard and analyst reports built on the star schema."""
