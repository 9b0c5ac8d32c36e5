"""Publish dashboard datasets with small-cell suppression to prevent re-identification of individuals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import union_all
from footfall.quality.population import suppress_small_cells
from footfall.session import run_concurrently
from footfall.sources import tables
from footfall.sources.warehouse import Warehouse


def publish_datasets(
    warehouse: Warehouse,
    markers: DataFrame,
    cells: DataFrame,
    districts: DataFrame,
    demographics: DataFrame,
    threshold: int = 10,
) -> None:
    """Overwrite the four published tables, suppressing counts of at least 1 and below ``threshold``.

    Ratios could reveal a suppressed count, so the marker's index is also nulled, as are all shares for
    the same area, hour and dimension. Inputs must already be aggregated from unsuppressed counts.
    """

    def suppress_counts(df: DataFrame, count_col: str) -> DataFrame:
        return suppress_small_cells(df, [count_col], threshold).drop("n_suppressed")

    masked_index = F.when(~F.col("suppressed"), F.col("popularity_index"))
    dimension_window = Window.partitionBy("area_id", "base_hour", "dimension")
    masked_share = F.when(
        ~F.bool_or("suppressed").over(dimension_window), F.col("share")
    )
    datasets = {
        tables.PUBLISHED_MAP: suppress_counts(markers, "population_nearby").withColumn(
            "popularity_index", masked_index
        ),
        tables.PUBLISHED_GRID: suppress_counts(cells, "population"),
        tables.PUBLISHED_DISTRICTS: suppress_counts(districts, "population"),
        tables.PUBLISHED_DEMOGRAPHICS: suppress_counts(
            demographics, "people"
        ).withColumn("share", masked_share),
    }
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.table(spec).replace, df) for spec, df in datasets.items()),
    )


def union_published_tables(warehouse: Warehouse) -> DataFrame:
    """Union all published tables into a common schema with ``subject``, date, hour, ``people`` and ``ratio``."""
    projections = {
        tables.PUBLISHED_MAP: [
            "place_id AS subject",
            "population_nearby AS people",
            "popularity_index AS ratio",
        ],
        tables.PUBLISHED_GRID: [
            "concat_ws(':', cell_x, cell_y) AS subject",
            "population AS people",
        ],
        tables.PUBLISHED_DISTRICTS: [
            "string(district_id) AS subject",
            "population AS people",
        ],
        tables.PUBLISHED_DEMOGRAPHICS: ["area_id AS subject", "share AS ratio"],
    }
    datasets = (
        warehouse.table(spec)
        .read()
        .selectExpr("*", f"'{spec.name.removeprefix('published_')}' AS dataset", *exprs)
        for spec, exprs in projections.items()
    )
    output_cols = (
        "dataset",
        "subject",
        "band",
        "base_date",
        "base_hour",
        "people",
        "ratio",
        "suppressed",
    )
    return union_all(datasets).select(*output_cols)
