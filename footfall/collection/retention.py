"""Age-based retention for archived payloads."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import timestamp_literal
from footfall.session import materialize
from footfall.sources.archive import Archive

RETENTION_DAYS = 365


def preview_expiry(
    archive: Archive, now: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Dry run: count all payloads and those at least ``days`` old, per source and UTC date."""
    is_expired = F.col("collected_at") <= timestamp_literal(
        _get_retention_cutoff(now, days)
    )
    return (
        archive.read()
        .groupBy("source", F.col("date").alias("utc_date"))
        .agg(
            F.count("*").alias("n_before"),
            F.count_if(is_expired).alias("n_expired"),
            F.sum(F.when(is_expired, F.octet_length("body")).otherwise(0)).alias(
                "expired_bytes"
            ),
        )
    )


def apply_expiry(
    archive: Archive, now: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Expire payloads at least ``days`` old, and return the preview along with the retained counts.

    ``n_hidden`` counts expired payloads that are only soft-deleted (hidden from reads); the rest are
    physically deleted. To reclaim their space, remove the ``folders_to_free``, which contain no other data.
    """
    preview = materialize(preview_expiry(archive, now, days), "expiry-preview")
    archive.expire(_get_retention_cutoff(now, days))
    group_keys = ["source", F.col("date").alias("utc_date")]
    retained = archive.read().groupBy(*group_keys).agg(F.count("*").alias("n_kept"))

    hour_partition = F.format_string(
        "date=%s/hour=%s", F.col("date").cast("string"), "hour"
    )
    partition_path = F.concat(
        F.lit(f"{archive.folder.path}/source="), "source", F.lit("/"), hour_partition
    )
    cutoff = archive.horizon() or _get_retention_cutoff(now, days)
    expired_paths = F.sort_array(
        F.collect_set(
            F.when(hour_partition < f"{cutoff:date=%Y-%m-%d/hour=%H}", partition_path)
        )
    )
    hidden = (
        archive.read_hidden()
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_hidden"), expired_paths.alias("folders_to_free"))
    )

    count_columns = ["n_before", "n_expired", "n_kept", "expired_bytes", "n_hidden"]
    report = preview.join(retained, ["source", "utc_date"], "left").join(
        hidden, ["source", "utc_date"], "full"
    )
    folders_to_free = F.coalesce("folders_to_free", F.array()).alias("folders_to_free")
    return report.fillna(0, count_columns).select(
        "source", "utc_date", *count_columns, folders_to_free
    )


def _get_retention_cutoff(now: datetime, days: int) -> datetime:
    if now.tzinfo is None or days < 0:
        raise ValueError(
            "Retention needs a present with a time zone and a period that is not negative."
        )
    return now.astimezone(timezone.utc) - timedelta(days=days)
