"""I/O for the input tables, the warehouse, the payload archive and the external APIs."""
