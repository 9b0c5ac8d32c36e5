"""Reconciliation reports for warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import union_all
from footfall.sources.tables import CORE_TABLES, TableSpec
from footfall.sources.warehouse import NULL_PARTITION, Table, Warehouse


def build_table_inventory(
    warehouse: Warehouse, specs: Sequence[TableSpec] = CORE_TABLES
) -> DataFrame:
    """Return one row per table with its layer and its column, row and date partition counts."""

    def summarize_table(table: Table) -> DataFrame:
        df = table.read()
        return df.agg(
            F.lit(table.spec.name).alias("table_name"),
            F.lit(table.spec.layer).alias("layer"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.count("*").alias("n_rows"),
            F.lit(len(table.partitions() - {NULL_PARTITION}))
            .cast("long")
            .alias("n_dates"),
        )

    return union_all(summarize_table(warehouse.table(spec)) for spec in specs)


def compute_daily_volumes(population: DataFrame) -> DataFrame:
    """Count rows, distinct hours and rows with geometry, and sum the population, per date, area name and source."""
    group_keys = ("base_date", "area_name", "source")
    hourly_volumes = population.groupBy(*group_keys, "base_hour").agg(
        F.count("*").alias("rows"),
        F.count("geom").alias("located"),
        F.sum("population_total").alias("total"),
    )
    return hourly_volumes.groupBy(*group_keys).agg(
        F.sum("rows").alias("n_rows"),
        F.count("base_hour").alias("n_hours"),
        F.sum("located").alias("n_located"),
        F.sum("total").alias("population_sum"),
    )
