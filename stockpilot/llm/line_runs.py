"""Drop lines that an earlier document already holds, batch by batch.

The store keeps the keys of all lines seen so far as sorted runs, newest
first.  A new batch is merge-anti-joined with one run after the other; what
is left is new and becomes a run of its own.  When a level has collected
`fanout` runs, they are merged into one run of the next level, so a batch
meets few runs however many came before it.

Runs and batches are bucketed by key, so a batch is shuffled once, when it
comes in, and joins with any number of runs move neither side.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm.scratch import new_path

#: White space that does not count at the ends of a line.
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_LOG = "step long, batch string, level int, run string, merged array<string>, dropped string"


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


@dataclass(frozen=True)
class LineRuns:
    """The runs under one folder.

    `min_length` is the least number of characters of a key that counts;
    shorter lines always stay.  `buckets` should grow with the number of
    lines a run is to hold (some ten million each) and must not change once
    the folder has runs.
    """
    spark: SparkSession
    path: str
    min_length: int = 10
    fanout: int = 4
    buckets: int = 16

    def log(self) -> list:
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.path}/log").orderBy("step").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def live(self) -> list:
        """Log entries of the runs that are not merged into another one."""
        entries = self.log()
        gone = {run for e in entries for run in e["merged"]}
        return [e for e in reversed(entries) if e["run"] not in gone]

    def run(self, path: str) -> DataFrame:
        return self.spark.table(self._table(path, "holder BIGINT"))

    def _table(self, path: str, columns: str) -> str:
        """The session's name for a bucketed table; it is given anew in each session."""
        name = "line_keys_" + hashlib.sha256(path.encode()).hexdigest()[:24]
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (key1 BIGINT, key2 BIGINT, {columns}) USING parquet "
                       f"CLUSTERED BY (key1, key2) SORTED BY (key1, key2) INTO {self.buckets} BUCKETS "
                       f"LOCATION '{path}'")
        return name

    def _write_run(self, step: int, rows: DataFrame) -> str:
        path = f"{self.path}/run-{step:06d}"
        (rows.select("key1", "key2", "holder").sortWithinPartitions("key1", "key2")
         .write.mode("overwrite").insertInto(self._table(path, "holder BIGINT")))
        return path

    def _keys(self, step: int, documents: DataFrame) -> DataFrame:
        """Keys of all lines that count, with their place in a text.  Rows
        may repeat an id, so a text is known by its id and its hash."""
        table = self._table(f"{self.path}/keys-{step:06d}", "doc_id BIGINT, text_hash BIGINT, place INT")
        lines = documents.where("doc_id IS NOT NULL").select(
            "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
        (lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= self.min_length)
         .select(F.xxhash64(F.lit(1), "key").alias("key1"), F.xxhash64(F.lit(2), "key").alias("key2"),
                 "doc_id", "text_hash", "place")
         .repartition(self.buckets, "key1", "key2").write.mode("overwrite").insertInto(table))
        return self.spark.table(table)

    def _record(self, *entry) -> None:
        self.spark.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def add(self, documents: DataFrame, batch: str) -> DataFrame:
        """Take in the lines of one batch of `documents` (doc_id, text).

        Returns (doc_id, text_hash, places): the lines to drop, counted from
        0, of each text that loses any.  A line goes if an earlier batch has its
        key, or a document of this batch with a smaller id.  A batch that
        was taken in before returns what it returned then.  Documents
        without an id keep all their lines and leave none in the runs.
        """
        entries = self.log()
        if before := next((e for e in entries if e["batch"] == batch), None):
            return self.spark.read.parquet(before["dropped"])
        step = max([0, *(e["step"] for e in entries)]) + 1
        keys = self._keys(step, documents)
        new = keys.groupBy("key1", "key2").agg(F.min("doc_id").alias("holder"))
        for entry in self.live():
            new = new.join(self.run(entry["run"]), ["key1", "key2"], "left_anti")
        run = self._write_run(step, new)
        path = f"{self.path}/dropped-{step:06d}"
        (keys.join(self.run(run), ["key1", "key2"], "left").where("holder IS NULL OR holder <> doc_id")
         .groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places")).write.mode("overwrite").parquet(path))
        self._record(step, batch, 0, run, [], path)
        self.compact()
        return self.spark.read.parquet(path)

    def compact(self) -> None:
        """Merge the runs of every level that is full."""
        level = 0
        while full := [e for e in self.live() if e["level"] == level]:
            if len(full) >= self.fanout:
                step = max(e["step"] for e in self.log()) + 1
                rows = self.run(full[0]["run"])
                for entry in full[1:]:
                    rows = rows.unionAll(self.run(entry["run"]))
                rows = rows.repartition(self.buckets, "key1", "key2")
                merged = [e["run"] for e in full]
                self._record(step, None, level + 1, self._write_run(step, rows), merged, None)
            level += 1


def drop_lines(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """`documents` with `text` less its dropped lines, and how many lines it
    had (n_lines) and lost (n_dropped).  A null text is one empty line."""
    rest = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    lines = documents.select(*(F.col(f"`{c}`") for c in rest),
                             F.xxhash64("text").alias("_text"), F.coalesce("text", F.lit("")).alias("_whole"))
    # The dropped lines grow with the corpus, so they are merged with the texts at every size.
    lost = dropped.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"),
                          F.col("places").alias("_places")).hint("merge")
    split = F.split("_whole", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1),
                          F.coalesce("_places", F.array().cast("array<int>")))
    shorter = F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n")
    text = F.when(F.col("_places").isNull(), F.col("_whole")).otherwise(shorter)
    return (lines.join(lost, (F.col("doc_id") == F.col("_doc")) & (F.col("_text") == F.col("_hash")), "left")
            .select(*(F.col(f"`{c}`") for c in rest), text.alias("text"),
                    F.size(split).cast("long").alias("n_lines"),
                    F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped")))


def dedupe(documents: DataFrame, batches: int = 4, path: str | None = None) -> DataFrame:
    """Drop repeated lines from a whole table, taken in by ranges of doc_id
    in ascending order, as if it had arrived in `batches` parts.  Repeated
    rows lose the same lines; of two texts with one id, neither loses a line
    to the other."""
    spark = documents.sparkSession
    runs = LineRuns(spark, path or new_path(spark, "line-runs"),
                    buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = documents.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    cuts = sorted({int(c) for c in cuts})
    dropped = None
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None], strict=True)):
        part = documents
        if low is not None:
            part = part.where(F.col("doc_id") > low)
        if high is not None:
            part = part.where(F.col("doc_id") <= high)
        found = runs.add(part, f"part {i}")
        dropped = found if dropped is None else dropped.unionAll(found)
    return drop_lines(documents, dropped)
