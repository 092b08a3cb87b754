"""The warehouse jobs as restartable Structured Streaming queries."""
