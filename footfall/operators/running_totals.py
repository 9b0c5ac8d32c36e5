"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import null_safe_join
from footfall.session import materialize


def add_exclusive_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add one column per entry in ``amounts`` with its sum over the preceding rows of the same group.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned,
    each partition is summed independently, and a group's total from earlier partitions is broadcast
    as an offset. There is at most one offset row per partition. ``order_by`` should have no ties.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    preceding_frame = (Window.unboundedPreceding, -1)
    cross_partition_window = Window.partitionBy(*by).orderBy("_range")
    local_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )

    partition_sums = partitioned.groupBy("_range", *by).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    prefix_sums = F.struct(
        *(
            F.sum(name)
            .over(cross_partition_window.rowsBetween(*preceding_frame))
            .alias(name)
            for name in amounts
        )
    )
    offsets = partition_sums.select(
        "_range",
        *by,
        F.when(F.row_number().over(cross_partition_window) > 1, prefix_sums).alias(
            "_carried"
        ),
    )
    running_totals = {
        name: F.zeroifnull(F.sum(amount).over(local_window))
        + F.zeroifnull(F.col("_carried")[name])
        for name, amount in amounts.items()
    }
    with_offsets = null_safe_join(
        partitioned,
        F.broadcast(offsets.dropna(subset="_carried")),
        ["_range", *by],
        "left",
    )
    return with_offsets.withColumns(running_totals).drop("_range", "_carried")
