"""Distributed operators that Spark lacks: spatial joins, skew-resistant joins and connected components."""
