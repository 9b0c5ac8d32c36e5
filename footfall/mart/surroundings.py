"""Count the points of interest near each place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.mart.nearby import RADIUS_M
from footfall.operators.neighbours import count_neighbours
from footfall.staging.places import get_place_points, get_place_types


def count_nearby_places(
    places: DataFrame, radius_m: float = RADIUS_M, by_type: bool = True
) -> DataFrame:
    """Count the other places within the radius of each place, as ``n_pois``.

    Every place gets a total row with a null ``poi_type``, even if it has no location or no neighbours.
    With ``by_type``, it also gets one row for each type found among its neighbours.
    """
    totals = places.select(F.col("place_id").alias("id")).dropna().distinct()
    totals = totals.withColumn("label", F.lit(None).cast("string"))
    labels = totals.union(get_place_types(places)) if by_type else totals
    counts = count_neighbours(
        get_place_points(places).withColumnRenamed("place_id", "id"), labels, radius_m
    )
    return (
        counts.unionByName(totals.withColumn("n", F.lit(0)))
        .groupBy(F.col("id").alias("place_id"), F.col("label").alias("poi_type"))
        .agg(F.sum("n").alias("n_pois"))
    )
