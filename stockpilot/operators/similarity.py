"""Character similarity of product keys.

score(a, b) = 200 * L / (len(a) + len(b)) on the token-sorted keys, where L
is the length of their longest common subsequence.  Spark has no LCS
function, so a short bit-parallel LCS scores the candidate pairs of Spark joins
one by one, and those within a block of keys many at once.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to the Python workers by value, so the UDF
# runs on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds of the memory that one task takes to compare keys.
QUERIES_AT_ONCE = 256
PAIRS_AT_ONCE = 16384


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings.

    Bit-parallel row update (Hyyrö, 2004): bit i of `v` is 0 where the
    LCS row has a step at position i of `a`; one pass over `b` with O(1)
    big-integer operations per character."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


@F.pandas_udf(T.IntegerType())
def lcs_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([lcs_length(x or "", y or "") for x, y in zip(a, b)], dtype="int32")


def _codes(forms: list[str]) -> np.ndarray:
    """Code points of each form, with -1 behind its end."""
    sizes = np.array([len(f) for f in forms])
    width = max(1, int(sizes.max()))
    points = np.array(forms, dtype=f"U{width}").view(np.uint32).reshape(len(forms), width).astype(np.int64)
    points[np.arange(width) >= sizes[:, None]] = -1
    return points


def _tokens(codes: np.ndarray) -> np.ndarray:
    """Each character with the number of its occurrence within the row; two
    rows share as many tokens as characters.  -1 stands for none."""
    ordered, at = np.sort(codes, axis=1), np.arange(codes.shape[1])
    new = np.ones(codes.shape, dtype=bool)
    new[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    return np.where(ordered < 0, -1, (ordered << 32) + at - np.maximum.accumulate(np.where(new, at, 0), axis=1))


def _token_bits(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The tokens of each row that are `known`, as bits: a row for each 64."""
    place = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
    row, column = np.nonzero((known[place] == tokens) & (tokens >= 0))
    bits = np.zeros((len(tokens), -(-len(known) // 64) * 64), dtype=bool)
    bits[row, place[row, column]] = True
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little").view("<u8").T)


def _letter_masks(codes: np.ndarray, letters: int) -> np.ndarray:
    """Where each letter stands in each row, by word of 64 places, row and
    letter.  The last letter is none."""
    masks = np.zeros((-(-codes.shape[1] // 64), len(codes), letters + 1), dtype=np.uint64)
    rows = np.arange(len(codes))
    for i, column in enumerate(codes.T):
        masks[i // 64, rows, column] |= np.uint64(1 << i % 64)
    masks[:, :, -1] = 0
    return masks


def lcs_lengths(masks: np.ndarray, rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """`lcs_length` of many pairs at once: of the string with the letter masks
    `masks[:, row]` and the one with the letters `codes`."""
    v = np.full((len(masks), len(rows)), np.uint64(2**64 - 1))
    base = rows * masks.shape[2]
    flat = masks.reshape(len(masks), -1)
    for column in codes.T:
        at, carry = base + column, None
        for word, places in zip(v, flat, strict=True):
            u = word & places[at]
            total = word + u
            over = total < u
            if carry is not None:
                total += carry
                over |= total < carry
            word[:] = total | (word - u)
            carry = over.astype(np.uint64) if len(v) > 1 else None
    # Places behind the end of a string match nothing, so their bits stay set.
    return np.bitwise_count(~v).sum(axis=0, dtype=np.int64)


def closest_two(asked: pa.Table, stock: pa.Table) -> pa.Table:
    """The two best-scoring stock keys of a block for each key asked for, ties
    to the smaller key, of those that score `least` or more.  Only pairs that
    share enough characters for this are compared in full."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    stock = stock.sort_by("key")
    if len(stock) and len(asked):
        points, queries = _codes(stock["form"].to_pylist()), _codes(asked["form"].to_pylist())
        sizes, lengths = (points >= 0).sum(axis=1), (queries >= 0).sum(axis=1)
        tokens = _tokens(points)
        known = np.unique(tokens)
        held, own = _token_bits(tokens, known), _token_bits(_tokens(queries), known)
        letters = np.unique(points[points >= 0])
        codes = np.where(points < 0, len(letters), np.searchsorted(letters, points))
        least, every_size = asked["least"].to_numpy(), np.arange(points.shape[1] + 1)
        # The smallest type that holds the number of shared characters is the fastest.
        kind = np.uint8 if len(held) < 4 else np.uint16 if len(held) < 1024 else np.uint32
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            part = range(start, min(start + QUERIES_AT_ONCE, len(asked)))
            in_reach, needed = [], {}
            for q in part:
                shared = np.bitwise_count(held[0] & own[0, q]).astype(kind)
                for word, bits in zip(held[1:], own[1:, q], strict=True):
                    shared += np.bitwise_count(word & bits)
                asked_for = (lengths[q], least[q])
                if asked_for not in needed:
                    by_size = np.ceil(least[q] * (every_size + lengths[q]) / 200.0 - 1e-9)
                    needed[asked_for] = np.minimum(by_size, np.iinfo(kind).max).astype(kind)[sizes]
                in_reach.append(np.flatnonzero(shared >= needed[asked_for]))
            rows, query = np.concatenate(in_reach), np.repeat(np.arange(len(part)), [len(r) for r in in_reach])
            if not len(rows):
                continue
            own_codes = queries[part.start:part.stop, :max(1, lengths[part.start:part.stop].max())]
            place = np.minimum(np.searchsorted(letters, own_codes), len(letters) - 1) if len(letters) else own_codes
            place = np.where(letters[place] == own_codes, place, len(letters)) if len(letters) else np.zeros_like(place)
            masks = _letter_masks(place, len(letters))
            common = np.concatenate([lcs_lengths(masks, query[i:i + PAIRS_AT_ONCE], codes[rows[i:i + PAIRS_AT_ONCE]])
                                     for i in range(0, len(rows), PAIRS_AT_ONCE)])
            score = 200.0 * common / np.maximum(sizes[rows] + lengths[start + query], 1)
            good = score >= least[start + query]
            rows, query, score = rows[good], query[good], score[good]
            order = np.lexsort((rows, -score, query))
            rows, query, score = rows[order], query[order], score[order]
            best = np.ones(len(query), dtype=bool)
            best[2:] = query[2:] != query[:-2]
            found.append((start + query[best], rows[best], score[best]))
    query, rows, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    return pa.table({"order_key": asked["key"].take(pa.array(query)).cast(pa.string()),
                     "stock_key": stock["key"].take(pa.array(rows)).cast(pa.string()),
                     "score": pa.array(score, pa.float64())})
