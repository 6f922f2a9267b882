"""Current stock position per (company, product key), kept up to date by
merging snapshot batches as they arrive.

A merged row replaces the stored one only when it wins the snapshot order
(period text, then balance, then the earlier export row).  That choice is a
maximum, so merging is commutative, associative and idempotent: the table
does not depend on how rows are split into batches or in which order they
come, and a repeated batch changes nothing.  Each merge rewrites only the
hash buckets its rows touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.operators.stock import (
    MATERIAL_FAMILY_TERMS,
    clean_stock_snapshots,
    exclude_material_families,
    snapshot_rank,
)
from stockpilot.sinks import merge_into_buckets, output_root
from stockpilot.sources.tables import read_stock_snapshots

POSITION_COLUMNS = ("company", "sku_key", "row_seq", "period", "description", "on_hand",
                    "future_stock", "outbound", "inbound", "sales", "unit_cost", "painted",
                    "bottles")
POSITION_BUCKETS = 16


def _keep_winner(combined: DataFrame) -> DataFrame:
    values = [c for c in POSITION_COLUMNS if c not in ("company", "sku_key")]
    best = F.max_by(F.struct(*values), snapshot_rank())
    return (combined.groupBy("bucket", "company", "sku_key").agg(best.alias("_w"))
            .select("company", "sku_key", "_w.*", "bucket"))


def merge_stock_positions(batch_raw: DataFrame, table_path: str,
                          terms: tuple[str, ...] = MATERIAL_FAMILY_TERMS,
                          buckets: int = POSITION_BUCKETS) -> None:
    """Clean and family-filter a batch of raw snapshot rows and merge it
    into the positions table at `table_path`."""
    rows = exclude_material_families(clean_stock_snapshots(batch_raw), terms)
    merge_into_buckets(rows.select(*POSITION_COLUMNS), table_path, ["company", "sku_key"],
                       buckets, _keep_winner)


def row_seq_batches(raw: DataFrame, batches: int) -> list[tuple[int, int]]:
    """Split the row_seq range into `batches` contiguous ranges (only the
    minimum and maximum reach the driver)."""
    lo, hi = raw.agg(F.min("row_seq"), F.max("row_seq")).first()
    if lo is None:
        return []
    step = max(1, -(-(hi - lo + 1) // batches))
    return [(a, min(a + step - 1, hi)) for a in range(lo, hi + 1, step)]


def upsert_stock_positions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           batches: int = 4) -> DataFrame:
    """Merge the snapshot export into the positions table batch by batch
    (row_seq ranges, the last batch first, then the first one again to show
    a replay is harmless) and return the table."""
    path = f"{output_root(spark, out_dir, 'stock_positions', data_dir)}/table"
    raw = read_stock_snapshots(spark, data_dir)
    ranges = row_seq_batches(raw, batches)
    order = list(reversed(ranges)) + ranges[:1]
    for lo, hi in order:
        merge_stock_positions(raw.where(F.col("row_seq").between(lo, hi)), path)
    try:
        return spark.read.parquet(path).select(*POSITION_COLUMNS)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], clean_stock_snapshots(raw).select(*POSITION_COLUMNS).schema)
