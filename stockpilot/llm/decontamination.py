"""Find passages of benchmark items inside training documents.

An item is reduced to windows of `span` consecutive words; an item with
fewer words is one window.  Documents and items are fingerprinted by
winnowing: of every `span - gram + 1` neighbouring word n-grams the one with
the smallest hash is kept.  A shared window holds the same n-grams on both
sides, so both keep the same one of them, and joining the fingerprints finds
every shared window.  Each joined fingerprint is then extended: the hashes
of all windows around it are compared on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpilot.llm import arrays, hash_filter
from stockpilot.llm.scratch import written

_MARKS = "marks array<struct<print:long,start:int,windows:array<long>>>"


def _winnow(grams: np.ndarray, together: np.ndarray, count: int) -> np.ndarray:
    """Places of the smallest of each `count` neighbouring n-grams (the last
    of equals), over the runs whose first place is marked in `together`."""
    n = len(together)
    least, at = grams[:n].copy(), np.zeros(n, dtype=np.int64)
    for i in range(1, count):
        other = grams[i:i + n]
        better = other <= least
        least[better] = other[better]
        at[better] = i
    return np.unique((np.arange(n) + at)[together])


def _fingerprints(hashes: np.ndarray, of_text: np.ndarray, span: int, gram: int,
                  known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept n-grams: hash, place of the first window that may hold it, and
    the hashes of the windows from there on (0 where a text has none)."""
    windows, whole = arrays.ngrams(hashes, span), arrays.within_text(of_text, span)
    around = span - gram + 1
    at = _winnow(arrays.ngrams(hashes, gram), whole, around)
    prints = arrays.ngrams(hashes, gram)[at]
    if known is not None:
        held = hash_filter.passes(known, prints)
        at, prints = at[held], prints[held]
    place = at[:, None] + np.arange(1 - around, 1)
    inside = (place >= 0) & (place < len(windows))
    place = np.where(inside, place, 0)
    if not len(windows):
        return prints, at, np.zeros((len(at), around), dtype=np.uint64)
    text = np.searchsorted(of_text, at, side="right")
    inside &= whole[place] & (np.searchsorted(of_text, place, side="right") == text[:, None])
    return prints, at - around + 1, np.where(inside, windows[place], np.uint64(0))


def _marks(hashes: np.ndarray, of_text: np.ndarray, span: int, gram: int, short: list[int],
           known: np.ndarray | None, whole_only: bool) -> pa.Array:
    """Fingerprints of each text.  `short` lists the lengths of items under
    `span` words; for those every n-gram of that length is a fingerprint and
    its own window (only the text as a whole if `whole_only`)."""
    prints, starts, windows = _fingerprints(hashes, of_text, span, gram, known)
    found = [(prints, starts, windows.ravel(), np.full(len(prints), windows.shape[1]))]
    for length in short:
        grams = arrays.ngrams(hashes, length)
        held = arrays.within_text(of_text, length)
        if whole_only:
            sizes = np.diff(of_text)
            held = held & (np.repeat(sizes, sizes)[:len(held)] == length)
        at = np.flatnonzero(held)
        if known is not None:
            at = at[hash_filter.passes(known, grams[at])]
        found.append((grams[at], at, grams[at], np.ones(len(at), dtype=np.int64)))
    prints, starts, sizes = (np.concatenate([x[i] for x in found]) for i in (0, 1, 3))
    inner = arrays.list_array(np.concatenate([x[2] for x in found]).view(np.int64), sizes, pa.int64())
    # A window begins at a negative distance where a text begins inside it.
    last = np.concatenate([x[1] + x[3] - 1 for x in found])
    text = np.searchsorted(of_text, last, side="right") - 1
    order = np.argsort(text, kind="stable")
    rows = pa.StructArray.from_arrays(
        [pa.array(prints[order].view(np.int64)),
         pa.array((starts - of_text[text])[order], pa.int32()), inner.take(pa.array(order))],
        names=["print", "start", "windows"])
    counts = np.bincount(text, minlength=len(of_text) - 1)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), rows)


def _scan(df: DataFrame, key: str, span: int, gram: int, short: list[int],
          known: np.ndarray | None, whole_only: bool) -> DataFrame:
    kind = df.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            data, offsets = arrays.text_bytes(part.column("text"))
            hashes, of_text = arrays.words(data, offsets, arrays.ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(np.diff(of_text)),
                 _marks(hashes, of_text, span, gram, short, known, whole_only)],
                names=["key", "n_words", "marks"])

    return (df.select(F.col(key).alias("key"), "text")
            .mapInArrow(scan, f"key {kind}, n_words long, {_MARKS}"))


def contaminated_words(documents: DataFrame, items: DataFrame, span: int = 10, gram: int = 5,
                       filter_log2_bits: int = 24) -> DataFrame:
    """For every row of `documents` (doc_id, text) the words that lie in a
    passage of `items` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window)
    and items (ids of the items with occurring windows, distinct, sorted as
    text).  Null and empty texts have no words and no hits; items without
    words have no window; an item without an id counts in n_hit only.  Rows
    that repeat a doc_id are judged one by one.  Other columns are ignored.

    `filter_log2_bits` sizes the bit array that keeps documents' other
    fingerprints out of the shuffle; it has no effect on the result.
    """
    words_of_items = _scan(items, "item_id", span, gram, list(range(1, span)), None, True)
    wanted = written(words_of_items.where("n_words > 0")
                     .select(F.col("key").alias("item_id"), "n_words", F.explode("marks").alias("mark"))
                     .select("item_id", "n_words", "mark.print", "mark.windows"), "item-prints")
    short = sorted(r["n_words"] for r in
                   wanted.where(F.col("n_words") < span).select("n_words").distinct().collect())
    known = hash_filter.build(wanted, "print", filter_log2_bits)

    scanned = written(_scan(documents, "doc_id", span, gram, short, known, False)
                      .withColumn("row", F.monotonically_increasing_id()), "document-prints")
    marks = (scanned.where(F.size("marks") > 0).select("row", F.explode("marks").alias("mark"))
             .select("row", "mark.print", "mark.start", F.col("mark.windows").alias("own")))
    size = F.when(F.size("own") == 1, F.col("n_words")).otherwise(F.lit(span))
    spans = (marks.join(wanted, "print")
             .where(F.size("own") == F.size("windows"))
             .select("row", "item_id", "start", size.alias("size"),
                     F.posexplode(F.zip_with("own", "windows", lambda a, b: (a == b) & (a != 0))))
             .where("col").select("row", "item_id", (F.col("start") + F.col("pos")).alias("start"), "size")
             .distinct())
    spans = written(spans, "shared-windows")

    before = (Window.partitionBy("row").orderBy("start", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    end = F.col("start") + F.col("size")
    hit = (spans.select("row", "start", "size").distinct()
           .withColumn("covered", F.coalesce(F.max(end).over(before), F.lit(0)))
           .groupBy("row").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "covered")))
                               .alias("n_hit")))
    held = (spans.select("row", F.col("item_id").cast("string").alias("item_id")).distinct()
            .groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("items")))
    return (scanned.select("row", F.col("key").alias("doc_id"), "n_words")
            .join(hit.join(held, "row"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
