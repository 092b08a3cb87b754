"""Data quality checks for the exports, raw data, cleaned feed and stored star schema."""
