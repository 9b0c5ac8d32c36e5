"""Data quality checks and monitoring for API calls, population feeds and the place master."""
