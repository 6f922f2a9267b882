"""BPE encoding and decoding of text columns for vocabularies of whole words.

Such a vocabulary drops white space and marks the last token of each word.
A text is cut at white space, and each new piece is normalised and split into
words by the rules of the vocabulary.  All new words of a batch are then merged
together: one array holds their parts side by side, another the rank at
which each part merges with the next.  Every round finds the lowest rank of
each word, joins the parts that have it, deletes the borders between them
and looks up the ranks beside them again, until no word has a merge left.

Most pieces recur, so their ids are remembered.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from stockpilot.llm import arrays

_REMEMBERED = 1 << 18
_SHORT = 64
#: Below this character `regex` and the library agree on what a letter is.
_RARE = "\u0250"
_NO_MERGE = np.iinfo(np.int64).max
_DECODED_ROWS = 256

# Bytes are written as printable characters: most as themselves, the others from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTED)}


class WordMerges:
    """Encoder for one vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        library = Tokenizer.from_str(vocabulary)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        parts = json.loads(vocabulary)
        self.find_words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        model = parts["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.size = max(ids.values()) + 1
        letters = [c for c in ids if len(c) == 1 and c + end in ids]
        self.inner = np.full(max(map(ord, letters)) + 1, -1)
        self.last = self.inner.copy()
        for c in letters:
            self.inner[ord(c)], self.last[ord(c)] = ids[c], ids[c + end]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        made_at = {made: rank for rank, (_, _, made) in enumerate(merges)}
        if any(made_at.get(part, -1) >= rank for rank, merge in enumerate(merges) for part in merge[:2]):
            raise ValueError("a merge comes before the merges that make its parts")
        self.made = np.array([made for _, _, made in merges])
        keys = np.array([a * self.size + b for a, b, _ in merges])
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.remembered = {text: np.int32(i).tobytes() for text, i in self.special.items()}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], _NO_MERGE)

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word (not empty) as 32-bit integers."""
        if not words:
            return []
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(w) for w in words])
        parts = self.inner[letters]
        parts[ends - 1] = self.last[letters[ends - 1]]
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        ranks = np.full(len(parts), _NO_MERGE)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self.pair_ranks(parts[inside], parts[inside + 1])
        while True:
            lowest = np.minimum.reduceat(ranks, np.flatnonzero(np.diff(word, prepend=-1)))
            found = np.flatnonzero((ranks == lowest[word]) & (ranks < _NO_MERGE))
            if not len(found):
                break
            # Of merges that overlap, as in "aaa", every second one from the left takes place.
            first = np.diff(found, prepend=-2) > 1
            place = np.arange(len(found))
            found = found[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
            parts[found] = self.made[ranks[found]]
            kept = np.ones(len(parts), dtype=bool)
            kept[found + 1] = False
            at = found - np.arange(len(found))
            parts, word, ranks = parts[kept], word[kept], ranks[kept]
            stale = np.concatenate([at, at[at > 0] - 1])
            ranks[stale] = _NO_MERGE
            stale = stale[stale + 1 < len(parts)]
            stale = stale[word[stale] == word[stale + 1]]
            ranks[stale] = self.pair_ranks(parts[stale], parts[stale + 1])
        data = parts.astype("<i4").tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()]
        return [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def words(self, piece: str) -> list[str]:
        """The words of a normalised piece, a letter for each byte."""
        if piece.isascii() and piece.isalpha():
            return [piece]
        if piece and max(piece) < _RARE:
            return [word.encode().decode("latin-1").translate(_BYTE_LETTERS) for word in self.find_words(piece)]
        return [word for word, _ in self.split(piece)]

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces of text without white space."""
        words = [self.words(piece) for piece in self.normalize(" ".join(pieces)).split(" ")]
        distinct = set(chain.from_iterable(words))
        # Long words take many rounds, so they don't hold up the others.
        short = [w for w in distinct if len(w) <= _SHORT]
        long = [w for w in distinct if len(w) > _SHORT]
        ids = dict(zip(chain(short, long), chain(self.merge(short), self.merge(long)), strict=True))
        for piece, found in zip(pieces, words, strict=True):
            self.remembered[piece] = ids[found[0]] if len(found) == 1 else b"".join(map(ids.__getitem__, found))

    def pieces(self, text: str) -> list[str]:
        for special in self.special:
            if special in text:
                text = text.replace(special, f" {special} ")
        # Python also splits at four control characters that aren't white space in Unicode.
        return regex.split(r"\s+", text) if _SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        pieces = [self.pieces(text) for text in texts]
        if len(self.remembered) > _REMEMBERED:
            self.remembered = {text: self.remembered[text] for text in self.special}
        new = list(set(chain.from_iterable(pieces)).difference(self.remembered))
        self.learn(new)
        found = [b"".join(map(self.remembered.__getitem__, p)) for p in pieces]
        for piece in new:
            if len(piece) > _SHORT:
                del self.remembered[piece]
        return found


_SEPARATORS = regex.compile("[\x1c-\x1f]")


@lru_cache(maxsize=4)
def encoder(vocabulary: str) -> WordMerges:
    return WordMerges(vocabulary)


def read_vocabulary(path: str) -> str:
    """A tokenizer file: model, normalizer and splitter as JSON."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(df: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Replace the `text` column by `ids`, the token ids of the whole text.

    `vocabulary` is the path of a tokenizer file on the driver.  Its special
    tokens are recognised in texts; none are added.  Null and empty texts,
    and those of white space alone, have no ids.  All other columns and
    repeated rows are kept; an existing column `ids` is replaced.
    """
    held = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary or default_vocabulary()))
    rest = [c for c in df.columns if c not in (text, "ids")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(held.value)
        for part in arrays.slices(batches, text):
            ids = encoding.encode([t or "" for t in part.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in rest),
                 arrays.list_array(np.frombuffer(b"".join(ids), dtype=np.int32),
                                   np.array([len(x) // 4 for x in ids], dtype=np.int64), pa.int32())],
                names=[*rest, "ids"])

    schema = T.StructType([*(df.schema[c] for c in rest), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return df.select(*map(_quoted, rest), _quoted(text)).mapInArrow(scan, schema)


@lru_cache(maxsize=4)
def tokens_by_id(vocabulary: str) -> pa.Array:
    """The token of each id, null for ids that have none."""
    parts = json.loads(vocabulary)
    tokens = {i: token for token, i in parts["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"] for t in parts["added_tokens"]}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())


def decode(df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add `decoded`, the tokens of `ids` as the vocabulary writes them, with
    a space between two, and `packed`, the ids as training files hold them:
    little-endian 32-bit integers in a row.  Null ids give an empty text; ids
    outside the vocabulary have no token."""
    held = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary or default_vocabulary()))
    rest = [c for c in df.columns if c not in ("decoded", "packed")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_by_id(held.value)
        for batch in batches:
            for at in range(0, len(batch), _DECODED_ROWS):
                part = batch.slice(at, _DECODED_ROWS)
                ids = part.column("ids").flatten().to_numpy(zero_copy_only=False).astype("<i4")
                known = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
                lengths = pc.fill_null(pc.list_value_length(part.column("ids")), 0).to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                texts = _joined(pa.ListArray.from_arrays(pa.array(ends), tokens.take(known)))
                packed = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), texts, packed],
                                                 names=[*rest, "decoded", "packed"])

    schema = T.StructType([*(df.schema[c] for c in rest), T.StructField("decoded", T.StringType()),
                           T.StructField("packed", T.BinaryType())])
    return df.select(*map(_quoted, rest)).mapInArrow(scan, schema)


def _joined(lists: pa.ListArray) -> pa.Array:
    """Texts of each list with spaces between; missing ones are left out."""
    if lists.values.null_count:
        return pa.array([" ".join(t for t in texts if t is not None) for texts in lists.to_pylist()], pa.string())
    return pc.binary_join(lists, " ")


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
