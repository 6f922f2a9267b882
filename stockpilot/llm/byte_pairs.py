"""Byte-level BPE encoding and decoding of text columns.

A text is cut into pieces by the vocabulary's split pattern, and each piece
is encoded on its own.  The bytes of a piece are read as Latin-1 characters,
so that an Aho-Corasick automaton finds the longest token at every place in
one pass.  The encoder takes the longest token that fits its left neighbour
and steps back to shorter ones where none does.  Two tokens fit if merging
their joined bytes by rank never merges across the border; the answer is
remembered.  No place is given up twice, so the work is linear in the length
of the piece, and the result is the one that merging by rank gives.

Most words recur, so the ids of a word with the space before it are
remembered as well, and texts are cut at spaces first.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpilot.llm import arrays

#: Split pattern of the rank files, as published with them.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

# Worker processes serve later stages as well and keep what they remember.
_REMEMBERED = 1 << 17
_NEVER = 1 << 60
_DECODED_ROWS = 256


class Remembered(dict):
    """Results of `make` for short texts.  When half of the room is full, what
    was not used since the last time is forgotten; frequent texts stay."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        super().__init__()
        self.make = make
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        made = self.older.get(text)
        if made is None:
            made = self.make(text)
        if len(text) <= 64:
            if len(self) >= _REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[text] = made
        return made


class BytePairs:
    """Encoder for one vocabulary."""

    def __init__(self, lines: list[bytes], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = {rank: len(token) for token, rank in self.ranks.items()}
        self.pieces = regex.compile(pattern).findall
        # The published pattern begins a piece at every space, except at one amid white space.
        self.uncut = regex.compile(r"\s (?!\S)" if pattern == SPLIT_PATTERN else "").search
        self.by_piece = Remembered(self.make_piece)
        self.by_word = Remembered(self.make_word)
        self.fitting: dict[tuple[int, int], bool] = {}
        self.left: dict[int, list[tuple[int, int]]] = {}
        self.right: dict[int, list[tuple[int, int]]] = {}
        self.shorter: dict[int, int] = {}
        self.backwards = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.backwards.add_word(token[::-1].decode("latin-1"), rank)
        self.backwards.make_automaton()

    def make_piece(self, piece: str) -> bytes:
        return array("i", self.encode_piece(piece.encode("utf-8", "surrogatepass"))).tobytes()

    def make_word(self, word: str) -> bytes:
        """The ids of a word after a space.  Most are one piece, which need not
        be remembered twice."""
        pieces = self.pieces(" " + word)
        return self.make_piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self.by_piece.__getitem__, pieces))

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.by_piece.__getitem__, self.pieces(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        if self.uncut(text):
            return self.encode_pieces(text)
        first, *words = text.split(" ")
        return self.encode_pieces(first) + b"".join(map(self.by_word.__getitem__, words))

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes `token`; none for a single byte."""
        parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
        while len(parts) > 2:
            merged = [self.ranks.get(self.tokens[a] + self.tokens[b], _NEVER)
                      for a, b in zip(parts, parts[1:], strict=False)]
            rank = min(merged)
            if rank >= token:
                raise ValueError(f"token {token} cannot be reached by merges")
            at = merged.index(rank)
            parts[at:at + 2] = [rank]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stand at one edge of `token` while it is merged, each
        with the rank of the merge that uses it up."""
        known = (self.left, self.right)[side]
        if token not in known:
            parts = self.halves(token)
            inner = self.edge(parts[side], side) if parts else []
            known[token] = [(token, _NEVER),
                            *((part, token if end == _NEVER else end) for part, end in inner)]
        return known[token]

    def fits(self, a: int, b: int) -> bool:
        """Whether `b` can follow `a`.  A merge across the border happens if
        its rank comes before the merges that use up its two parts; among
        equal ranks the leftmost merge comes first."""
        if len(self.fitting) >= 2 * _REMEMBERED:
            self.fitting.clear()
        get, tokens, right = self.ranks.get, self.tokens, self.edge(b, 0)
        self.fitting[a, b] = False
        for x, x_end in self.edge(a, 1):
            for y, y_end in right:
                rank = get(tokens[x] + tokens[y])
                if rank is not None and rank < x_end and rank <= y_end:
                    return False
        self.fitting[a, b] = True
        return True

    def shorten(self, token: int) -> int:
        """The longest token that `token` begins with, or -1."""
        if token not in self.shorter:
            whole = self.tokens[token]
            self.shorter[token] = next((self.ranks[whole[:n]] for n in range(len(whole) - 1, 0, -1)
                                        if whole[:n] in self.ranks), -1)
        return self.shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        size, lengths, fitting = len(piece), self.lengths, self.fitting
        # Of the tokens that end at one place the automaton gives the longest first, so that one stays.
        by_end = dict(reversed(list(self.backwards.iter(piece[::-1].decode("latin-1")))))
        longest = [by_end[end] for end in range(size - 1, -1, -1)]
        open_at = bytearray(b"\1") * (size + 1)
        found: list[int] = []
        at, token, last = 0, longest[0], -1
        while at < size:
            end = at + lengths[token]
            if open_at[end] and (last < 0 or (known := fitting.get((last, token)))
                                 or known is None and self.fits(last, token)):
                found.append(token)
                if end == size:
                    break
                at, last, token = end, token, longest[end]
                continue
            token = self.shorten(token)
            while token < 0:
                open_at[at] = 0
                token = found.pop()
                at -= lengths[token]
                last = found[-1] if found else -1
                token = self.shorten(token)
        return found


@lru_cache(maxsize=4)
def encoder(vocabulary: bytes, pattern: str) -> BytePairs:
    return BytePairs(vocabulary.splitlines(), pattern)


def read_vocabulary(path: str) -> bytes:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(df: DataFrame, vocabulary: str | None = None, text: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace the `text` column by `ids`, the token ids of the whole text.

    `vocabulary` is the path of a rank file on the driver.  Special tokens
    are ordinary text.  Null and empty texts have no ids.  All other columns
    and repeated rows are kept; an existing column `ids` is replaced.
    """
    held = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary or default_vocabulary()))
    rest = [c for c in df.columns if c not in (text, "ids")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(held.value, pattern)
        for part in arrays.slices(batches, text):
            ids = [encoding.encode(t or "") for t in part.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in rest),
                 arrays.list_array(np.frombuffer(b"".join(ids), dtype=np.int32),
                                   np.array([len(x) // 4 for x in ids]), pa.int32())],
                names=[*rest, "ids"])

    schema = T.StructType([*(df.schema[c] for c in rest), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return df.select(*map(_quoted, rest), _quoted(text)).mapInArrow(scan, schema)


def decode(df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add `decoded`, the bytes that the token ids in `ids` stand for.  Null
    ids give no bytes; an id outside the vocabulary is an error."""
    held = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary or default_vocabulary()))
    rest = [c for c in df.columns if c != "decoded"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(held.value, SPLIT_PATTERN).tokens
        tokens = pa.array([known.get(i) for i in range(max(known) + 1)], pa.binary())
        for batch in batches:
            for at in range(0, len(batch), _DECODED_ROWS):
                part = batch.slice(at, _DECODED_ROWS)
                lists = pc.fill_null(pc.list_value_length(part.column("ids")), 0).to_numpy(zero_copy_only=False)
                found = tokens.take(part.column("ids").flatten())
                if found.null_count:
                    raise ValueError("an id is not in the vocabulary")
                ends = np.frombuffer(found.buffers()[1], dtype=np.int32) if len(found) else np.zeros(1, dtype=np.int32)
                begins = ends[np.concatenate([[0], np.cumsum(lists)])]
                texts = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(begins), found.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), texts], names=[*rest, "decoded"])

    schema = T.StructType([*(df.schema[c] for c in rest), T.StructField("decoded", T.BinaryType())])
    return df.select(*map(_quoted, rest)).mapInArrow(scan, schema)


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")
