"""Ready-to-run jobs and reports.

Each plan takes a SparkSession and a folder of input tables and returns a DataFrame. Plans only
wire tables to library functions. A plan that writes tables takes the warehouse folder as
``output`` and defaults to a new one in the shared folder.

The ``sql`` folder holds a DuckDB reference query for each exact plan; the tests compare their results.
"""
