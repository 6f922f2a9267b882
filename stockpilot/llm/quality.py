"""Document quality by pairwise ranking.

A Bradley-Terry model gives each text a worth that is linear in figures of
its style.  It is learnt from preference pairs, a text marked good against
one marked bad, by logistic loss on the difference of their figures.  The
threshold between good and bad is a quantile of the worths: the share of
labelled texts that are bad lies below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpilot.llm import arrays, logistic
from stockpilot.llm.scratch import written

#: Bytes counted together: letters by case, digits, spaces, line ends and
#: beyond ASCII; every punctuation mark is counted on its own.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[32], _CLASS[10], _CLASS[128:] = 1, 2, 3, 4, 5, 6
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS[_MARKS] = np.arange(7, 7 + len(_MARKS))
_CLASSES = 7 + len(_MARKS)


def _distinct(of_text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Distinct hashes of each text."""
    order = np.lexsort((hashes, of_text))
    text, value = of_text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return np.bincount(text[new], minlength=texts)


def figures(texts: pa.Array) -> np.ndarray:
    """One row per text: roots of the shares of each class of bytes, length,
    length of words, and how many words and word triples are repeats."""
    data, offsets = arrays.text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    text = np.repeat(np.arange(n), sizes)
    shares = np.bincount(text * _CLASSES + _CLASS[data], minlength=n * _CLASSES).reshape(n, _CLASSES)
    hashes, at = arrays.words(data, offsets, arrays.NOT_SPACE)
    words = np.diff(at)
    of_text = np.repeat(np.arange(n), words)
    threes, whole = arrays.ngrams(hashes, 3), arrays.within_text(at, 3)
    triples = np.bincount(of_text[:len(whole)][whole], minlength=n)
    same = np.bincount(of_text[1:][(hashes[1:] == hashes[:-1]) & (of_text[1:] == of_text[:-1])], minlength=n)
    some = np.maximum(words, 1)
    return np.column_stack([
        np.sqrt(shares / np.maximum(sizes, 1)[:, None]), np.log1p(sizes), np.log1p(words), np.log1p(sizes / some),
        _distinct(of_text, hashes, n) / some, same / some,
        _distinct(of_text[:len(whole)][whole], threes[whole], n) / np.maximum(triples, 1), words == 0])


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    threshold: float

    def worth(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.spread, -6, 6) @ self.weights

    def scores(self, x: np.ndarray, at_threshold: float) -> np.ndarray:
        """Worths between 0 and 1, with the threshold at `at_threshold`."""
        return logistic.sigmoid(self.worth(x) - self.threshold + np.log(at_threshold / (1 - at_threshold)))


def _weights(scaled: np.ndarray, good: np.ndarray, pairs_each: int = 8, seed: int = 7) -> np.ndarray:
    """Weights learnt from scaled figures of texts marked good or bad, some of
    each.  Every text takes part in at least `pairs_each` pairs."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    order = np.random.default_rng(seed)
    count = pairs_each * max(len(better), len(worse))
    first = better[order.permutation(count) % len(better)]
    second = worse[order.permutation(count) % len(worse)]
    return logistic.fit(scaled[first] - scaled[second], np.ones(count), penalty=5.0)


def _with_figures(df: DataFrame) -> DataFrame:
    rest = [c for c in df.columns if c not in ("text", "figures")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            x = figures(part.column("text"))
            rows = arrays.list_array(x.ravel(), np.full(len(x), x.shape[1]), pa.float64())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), rows], names=[*rest, "figures"])

    schema = T.StructType([*(df.schema[c] for c in rest), T.StructField("figures", T.ArrayType(T.DoubleType()))])
    return df.mapInArrow(scan, schema)


def train(documents: DataFrame, labels: DataFrame, group_texts: int = 20_000) -> QualityModel:
    """A model from all of `documents` (doc_id, text) that `labels` (doc_id,
    quality) marks.

    Texts are compared within groups of about `group_texts`, each in a task of
    its own, and the weights are the mean over the groups.  The threshold is a
    quantile over all texts.  Without labels of both kinds nothing tells texts
    apart: all of them score exactly the threshold and so count as worth
    keeping."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    # Figures are much smaller than texts, so they are what a join may shuffle.
    rows = written(_with_figures(documents.select("doc_id", "text")).withColumn("row", F.monotonically_increasing_id())
                   .join(known, "doc_id"), "labelled-figures")
    width = figures(pa.array([""])).shape[1]
    each = [F.get("figures", F.lit(i)) for i in range(width)]
    texts, bad, *moments = rows.agg(F.count("*"), F.count_if(F.col("quality") == 0), *map(F.avg, each),
                                    *map(F.stddev_pop, each)).first()
    if bad in (0, texts):
        return QualityModel(np.zeros(width), np.zeros(width), np.ones(width), 0.0)
    plain = QualityModel(np.eye(width), np.array(moments[:width]), np.array(moments[width:]) + 1e-3, 0.0)

    def learn(group: pa.Table) -> pa.Table:
        group = group.sort_by([("row", "ascending"), ("quality", "ascending")])
        good = group["quality"].to_numpy() == 1
        if good.all() or not good.any():
            return pa.table({"n": pa.array([], pa.int64()), "weights": pa.array([], pa.list_(pa.float64()))})
        x = group["figures"].combine_chunks().flatten().to_numpy().reshape(len(good), width)
        return pa.table({"n": [len(good)], "weights": [_weights(plain.worth(x), good)]})

    groups = -(-texts // group_texts)
    learnt = (rows.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
              .applyInArrow(learn, "n long, weights array<double>").toPandas().sort_values("n"))
    if not len(learnt):
        return QualityModel(np.zeros(width), plain.centre, plain.spread, 0.0)
    weights = np.average(np.array(learnt["weights"].tolist()), axis=0, weights=learnt["n"])
    model = QualityModel(weights, plain.centre, plain.spread, 0.0)

    def worths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("figures").flatten().to_numpy().reshape(len(batch), width)
            yield pa.RecordBatch.from_arrays([pa.array(model.worth(x))], names=["worth"])

    # The worths on both sides of the quantile.
    sides = [(bad - 0.5) / texts, (bad + 0.5) / texts]
    below, above = (rows.select("figures").mapInArrow(worths, "worth double")
                    .agg(F.percentile_approx("worth", sides, 1_000_000)).first()[0])
    return QualityModel(weights, plain.centre, plain.spread, below + (above - below) * (1 - bad / texts))


def score(documents: DataFrame, model: QualityModel, at_threshold: float = 0.7) -> DataFrame:
    """doc_id and `score` of every row: from 0 to 1, `at_threshold` or more
    for texts worth keeping.  Null and empty texts are scored as texts
    without words; repeated rows are scored one by one."""
    held = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(held.value.scores(figures(part.column("text")), at_threshold))],
                names=["doc_id", "score"])

    return (documents.select("doc_id", "text")
            .mapInArrow(scan, T.StructType([documents.schema["doc_id"], T.StructField("score", T.DoubleType())])))
