"""Writing report tables: Parquet tables, JSON record sets, and in-place
keyed merges into bucketed tables.

Output locations are arguments.  When a caller gives none, outputs go under
`spark.stockpilot.output.dir`, else under the session's checkpoint folder,
both shared folders on a cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpilot.session import ensure_checkpoint_dir, reliable_checkpoint

OUTPUT_DIR_CONF = "spark.stockpilot.output.dir"


def source_tag(path: str) -> str:
    """Short stable tag of an input location, so default output folders of
    different inputs never mix (incremental jobs keep state there)."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_root(spark: SparkSession, out_dir: str | None, job: str,
                source: str | None = None) -> str:
    """`out_dir`, or `<output dir>/<job>[/<source tag>]` by default."""
    if out_dir:
        return out_dir.rstrip("/")
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or ensure_checkpoint_dir(spark)
    root = f"{base.rstrip('/')}/{job}"
    return f"{root}/{source_tag(source)}" if source else root


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet table and return it read back: later steps read
    the written files, so the lineage is cut and every reader sees the
    same rows."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def _json_fragment(c: str, dtype: T.DataType, null_as: str) -> Column:
    """JSON text of one value; `null_as` replaces null (NaN counts as null)."""
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = F.nanvl(col, F.lit(None).cast(dtype))
    text = F.regexp_extract(F.to_json(F.array(col)), r"(?s)^\[(.*)\]$", 1)
    return F.when(col.isNull(), F.lit(null_as)).otherwise(text)


def json_records(df: DataFrame, null_as: str = "null") -> DataFrame:
    """One JSON object per row as text.  Non-ASCII text is written as is;
    null and NaN become `null_as` (`""`, `0` or `null`)."""
    parts = []
    for f in df.schema.fields:
        key = F.lit(f'"{f.name}":')
        parts.append(F.concat(key, _json_fragment(f.name, f.dataType, null_as)))
    body = F.concat_ws(",", *parts) if parts else F.lit("")
    return df.select(F.concat(F.lit("{"), body, F.lit("}")).alias("value"))


def write_json_records(df: DataFrame, path: str, null_as: str = "null") -> int:
    """Overwrite `path` with JSON records; returns the rows written."""
    json_records(df, null_as).write.mode("overwrite").option("compression", "none").text(path)
    return df.sparkSession.read.text(path).count()


def key_bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.hash(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def merge_into_buckets(updates: DataFrame, path: str, bucket_keys: list[str], buckets: int,
                       merge) -> None:
    """Merge `updates` into the table at `path`, rewriting only the buckets
    the updates touch (dynamic partition overwrite).

    `merge(current_and_updates)` receives the touched buckets' current rows
    together with the updates, tagged `_incoming` (false / true), and
    returns the new rows of those buckets.  The merged rows are
    checkpointed before the write, so the table is never read and
    overwritten by the same job."""
    spark = updates.sparkSession
    upd = updates.withColumn("bucket", key_bucket(bucket_keys, buckets))
    touched = [r["bucket"] for r in upd.select("bucket").distinct().collect()]
    if not touched:
        return
    combined = upd.withColumn("_incoming", F.lit(True))
    try:
        current = (spark.read.parquet(path).where(F.col("bucket").isin(touched))
                   .withColumn("_incoming", F.lit(False)))
        combined = current.unionByName(combined, allowMissingColumns=True)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    merged = reliable_checkpoint(merge(combined))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
