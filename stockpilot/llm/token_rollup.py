"""Token totals by source, language and tokenizer, kept up to date by deltas.

Every change of the corpus is a signed row: an insert adds a document's
tokens, a delete takes them away, a revision does both.  A batch of changes
is summed up before it is stored, in a folder of its own.  Totals are the sum
over all batches, so neither the corpus nor older batches are read again.
Committing a batch a second time replaces what it stored and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm import byte_pairs

GROUP = ("source", "lang", "tokenizer")
_STORED = "source string, lang string, tokenizer string, documents long, tokens long"


def with_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """`documents` with `tokens`, the length of the text in token ids (none
    for a null text), and `tokenizer`, the name of the vocabulary's file."""
    path = vocabulary or byte_pairs.default_vocabulary()
    held = documents.sparkSession.sparkContext.broadcast(byte_pairs.read_vocabulary(path))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = byte_pairs.encoder(held.value, byte_pairs.SPLIT_PATTERN)
        for texts in batches:
            yield texts.map(lambda t: len(encoding.encode(t or "")) // 4)

    name = path.rsplit("/", 1)[-1].removesuffix(".tiktoken")
    return documents.withColumn("tokens", tokens("text")).withColumn("tokenizer", F.lit(name))


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows for documents that are gone or replaced (`before`) and
    new or replacing ones (`after`), both with tokens counted."""
    parts = [df.select(*GROUP, "tokens", F.lit(sign).alias("sign"))
             for df, sign in ((before, -1), (after, 1)) if df is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionAll(parts[1])


class TokenRollup:
    """The batches under one folder.  Null sources and languages form groups
    of their own."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def commit(self, batch: int, signed: DataFrame) -> None:
        """Store the sums of one batch, or replace them if it was stored."""
        sums = signed.groupBy(*GROUP).agg(F.sum("sign").alias("documents"),
                                          F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).alias("tokens"))
        sums.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def totals(self) -> DataFrame:
        """documents and tokens of every group that has any documents."""
        try:
            stored = self.spark.read.schema(_STORED).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self.spark.createDataFrame([], _STORED)
        return (stored.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 OR tokens <> 0"))
