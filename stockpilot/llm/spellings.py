"""Spelling variants: words of a corpus grouped under their most common form.

Two words are near if one inserted, deleted or replaced letter turns one
into the other.  Then they share the first or the last half of the shorter
word, so words meet by these halves and only words that share one are
compared.  A hot half, as of "inter", is cut into blocks that meet in pairs.

Within a group, a bit-sliced index holds one bit set of the words for each
letter at each place.  A word is looked up against all words at once: letter
by letter, one bit set keeps the words without an error so far, one those
with a replaced letter, and one, read a place further on, those with an
additional letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpilot.llm.scratch import written

#: Latin letters, those with accents included.
WORD = re.compile("[A-Za-zÀ-ÿ]+")

_COUNTED = 1 << 17
_TEXT_CHARS = 1 << 20
_ASKED = 512
#: Words that are compared at a time.
BLOCK = 4096


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def text_parts(text: str) -> Iterator[str]:
    """A text in parts of about a million characters, cut at spaces."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + _TEXT_CHARS)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def count_words(documents: DataFrame, shortest: int = 6, text: str = "text") -> DataFrame:
    """`word` and `n`, how often it occurs in all texts.  Words are runs of
    Latin letters with A-Z in lower case and at least `shortest` letters.
    Null and empty texts have none; repeated rows count again."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            kept = [(w, n) for w, n in found.items() if len(w) >= shortest]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                               pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

        found: Counter[str] = Counter()
        for batch in batches:
            for value in pc.ascii_lower(batch.column(0)):
                for part in text_parts(value.as_py() or ""):
                    found.update(WORD.findall(part))
                    if len(found) > _COUNTED:
                        yield counted()
                        found.clear()
        yield counted()

    return (documents.select(text).mapInArrow(scan, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _halves(words: DataFrame) -> DataFrame:
    """Each word under the halves that it may share with a near word.  `base`
    is the length of the shorter word, so a word stands under its own length
    and under one letter less."""
    size, half = F.length("word"), F.floor(F.col("base") / 2).cast("int")
    return (words.withColumn("base", F.explode(F.array(size - 1, size))).where("base > 0")
            .withColumn("last", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("half", F.when(F.col("last"), F.right("word", F.col("base") - half))
                        .otherwise(F.left("word", half))))


def _groups(words: DataFrame, block: int) -> DataFrame:
    """Words with the group in which they are compared.  A half with more
    than `block` words is cut into blocks by a hash of the word, and each
    pair of blocks is one group; small halves share a group."""
    keys = ["base", "last", "half"]
    rows = _halves(words)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"), F.min(F.length("word")).alias("least"))
    rows = rows.join(sizes.where("size > 1 AND least = base").drop("least"), keys)
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("word"), blocks).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = written(rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other"),
                   "word-halves")
    slots = max(1, rows.count() // block)
    return rows.withColumn("slot", F.pmod(F.xxhash64(*keys, "low", "high"), F.lit(slots)))


def _letter_sets(codes: np.ndarray, letters: int) -> np.ndarray:
    """For each place and letter, the words that have it there, as bits."""
    rows = -(-len(codes) // 64) * 64
    sets = np.zeros((codes.shape[1], letters, rows // 64), dtype=np.uint64)
    for place in range(codes.shape[1]):
        held = np.zeros((letters, rows), dtype=bool)
        held[codes[:, place], np.arange(len(codes))] = True
        sets[place] = np.packbits(held, axis=1, bitorder="little").view("<u8")
    return sets


def near_pairs(words: list[str], base: int, by_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of near words, the shorter first, among words of `base` letters
    and one more.  Words under their last half (`by_last`) leave out those
    with the same first half, which meet under that one."""
    lengths = np.array([len(w) for w in words])
    letters, codes = np.unique(np.frombuffer("".join(w.ljust(base + 1, "\0") for w in words).encode("utf-32-le"), np.uint32),
                               return_inverse=True)
    codes = codes.reshape(len(words), base + 1)
    sets = _letter_sets(codes, len(letters))
    same_length, longer = (np.packbits(np.pad(lengths == n, (0, -len(words) % 64)), bitorder="little").view("<u8")
                           for n in (base, base + 1))
    asked = np.flatnonzero(lengths == base)
    left, right = [], []
    for begin in range(0, len(asked), _ASKED):
        rows = asked[begin:begin + _ASKED]
        exact = np.full((len(rows), sets.shape[2]), ~np.uint64(0))
        replaced, added, same_half = np.zeros_like(exact), np.zeros_like(exact), np.zeros_like(exact)
        for place in range(base):
            if place == base // 2:
                same_half = exact
            here, next_on = sets[place, codes[rows, place]], sets[place + 1, codes[rows, place]]
            added = (added | exact) & next_on
            replaced = replaced & here | exact & ~here
            exact = exact & here
        found = replaced & same_length | (added | exact) & longer
        found &= ~np.where(by_last[rows, None], same_half, np.uint64(0))
        row, word = np.nonzero(found)
        hit, bit = np.nonzero(np.unpackbits(found[row, word][:, None].view(np.uint8), axis=1, bitorder="little"))
        left.append(rows[row[hit]])
        right.append(word[hit] * 64 + bit)
    return np.concatenate([[], *left]).astype(int), np.concatenate([[], *right]).astype(int)


def _compare(table: pa.Table) -> pa.Table:
    """Near words of one group, in both directions."""
    found = [pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})]
    for base in pc.unique(table["base"]).to_pylist():
        rows = table.filter(pc.equal(table["base"], base)).combine_chunks()
        words = rows["word"].to_pylist()
        last, own, low, high = (rows[c].to_numpy() for c in ("last", "own", "low", "high"))
        half = rows["half"].combine_chunks().dictionary_encode().indices.to_numpy()
        a, b = near_pairs(words, base, last)
        # The words of a pair must meet under one half, in the two blocks of this group.
        met = ((half[a] == half[b]) & (last[a] == last[b]) & (low[a] == low[b]) & (high[a] == high[b])
               & (np.minimum(own[a], own[b]) == low[a]) & (np.maximum(own[a], own[b]) == high[a]))
        a, b = a[met], b[met]
        uneven = np.array([len(w) for w in words])[b] > base if len(b) else np.zeros(0, dtype=bool)
        asked, near = np.concatenate([a, b[uneven]]), np.concatenate([b, a[uneven]])
        found.append(pa.table({"word": rows["word"].take(pa.array(asked)), "near": rows["word"].take(pa.array(near)),
                               "near_n": rows["n"].take(pa.array(near))}))
    return pa.concat_tables(found)


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """`word`, `near` and `near_n` for every two near words of a table of
    distinct words (`word`, `n`), once in each direction."""
    return _groups(words, block).groupBy("slot").applyInArrow(_compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow `form` from each word to the last one.  Every round doubles the
    steps taken, and counts grow with each step, so few rounds are needed."""
    roots = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(roots.join(further, "root", "left"), "word-roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return roots


def variants(words: DataFrame, times: int = 5, block: int = BLOCK) -> DataFrame:
    """Group distinct words (`word`, `n`) under their usual spelling.

    `form` is the most frequent near word (of equals the first in code-point
    order) if it occurs at least `times` times as often, with its count
    `form_n`; else both are null.  `root` follows the forms to the last one,
    and is the word itself without a form.  `n_near` counts near words.  An
    empty table gives no rows; null words are left out.
    """
    words = written(words.where("word IS NOT NULL").select("word", "n"), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words, block).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual: Column = F.col("best.near_n") >= F.lit(times) * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, F.col("best.near_n")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
