"""Analytical and dashboard queries over the crowding index and the population time series."""
