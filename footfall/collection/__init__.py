"""Data collection: API call planning, outcome classification and payload storage."""
