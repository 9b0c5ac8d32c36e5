"""Forecasts, anomaly detection and clustering."""
