"""Foot-traffic analytics on Spark: builds an hourly crowding index from raw place and population feeds."""

__version__ = "0.1.0"
