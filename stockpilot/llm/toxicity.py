"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary
text.  A window of text that repeats toxic wording compresses better with
the first.  The gains over all windows of a text, summed up in a few
figures, are turned into a probability by thresholds that are calibrated on
labelled texts the dictionaries have not seen.

Both dictionaries end in the same ordinary text, so that common wording
costs the same with either and only the trained part decides.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpilot.llm import logistic

WINDOW = 128
SNIPPET = 32
TRAINED_BYTES = 32 << 10
COMMON_BYTES = 512 << 10


def windows(text: str | None, size: int) -> list[bytes]:
    """The whole text in lower-case windows of `size` bytes and up to the
    next space, if one is near."""
    data = (text or "").lower().encode("utf-8", "surrogatepass")
    found, at = [], 0
    while at < len(data):
        end = data.find(b" ", at + size, at + size + 40)
        end = end if end > 0 else at + size
        found.append(data[at:end])
        at = end
    return found


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    log = max(17, len(content).bit_length())
    settings = zstandard.ZstdCompressionParameters(
        window_log=log + 1, hash_log=log, chain_log=log, search_log=4, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False)
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)


def _lengths(content: zstandard.ZstdCompressor, parts: list[bytes]) -> np.ndarray:
    return np.fromiter((len(content.compress(p)) for p in parts), dtype=np.int64, count=len(parts))


@dataclass(frozen=True)
class Bounds:
    """How much text the dictionaries are learnt from.  Scoring reads every
    text whole; these only bound the sample that one machine learns from."""
    #: Labelled texts of each kind.
    toxic_texts: int = 3000
    ordinary_texts: int = 6000
    #: Characters of a labelled text, from a place chosen by its hash.
    text_chars: int = 50_000
    #: Windows of a text that go into the content of a dictionary.
    windows_of_text: int = 40
    #: Bytes of text of either kind that snippets are compared with.
    compared_bytes: int = 1 << 20
    #: Snippets of toxic texts that are compared, for each half of the texts.
    snippets: int = 60_000


def _sample(texts: list[str], size: int, each: int, order: random.Random) -> bytes:
    """Windows from all over the texts, at most `each` of a text and `size`
    bytes in all."""
    parts: list[bytes] = []
    for text in texts:
        own = windows(text, WINDOW // 2)
        parts += order.sample(own, min(each, len(own)))
    order.shuffle(parts)
    return b"".join(parts)[:size]


def _trained(parts: list[bytes], order: random.Random) -> bytes:
    """Content of a dictionary trained on `parts`; the parts themselves if
    they are too few to train on."""
    try:
        return zstandard.train_dictionary(TRAINED_BYTES + 512, parts, level=3).as_bytes()[-TRAINED_BYTES:]
    except zstandard.ZstdError:
        return b"".join(order.sample(parts, len(parts)))[:TRAINED_BYTES]


def _telling(texts: list[str], ordinary: list[str], bounds: Bounds, order: random.Random) -> list[bytes]:
    """Snippets of toxic texts whose wording recurs in other toxic texts but
    not in ordinary ones.  Much longer repeats are copies and don't count."""
    common, found = _compressor(_sample(ordinary, bounds.compared_bytes, bounds.windows_of_text, order)), []
    halves = texts[0::2], texts[1::2]
    for own, other in (halves, halves[::-1]):
        toxic = _compressor(_sample(other, bounds.compared_bytes, bounds.windows_of_text, order))
        parts = [p for t in own for p in windows(t, SNIPPET)]
        parts = order.sample(parts, min(len(parts), bounds.snippets))
        gain = _lengths(common, parts) - _lengths(toxic, parts)
        found += [parts[i] for i in np.flatnonzero((gain >= 3) & (gain <= SNIPPET // 3))]
    return found


@lru_cache(maxsize=2)
def _pair(toxic: bytes, ordinary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    return _compressor(toxic), _compressor(ordinary)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def figures(self, text: str | None) -> list[float]:
        parts = windows(text, WINDOW)
        if not parts:
            return [0.0] * 6
        toxic, ordinary = _pair(self.toxic, self.ordinary)
        gain = _lengths(ordinary, parts) - _lengths(toxic, parts)
        top = np.sort(gain)[-3:]
        return [float(x) for x in (top[-1], top.mean(), gain.mean(), (gain >= 3).mean(), (gain >= 5).mean(),
                                   np.log1p(len(parts)))]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        x = (np.array([self.figures(t) for t in texts]).reshape(-1, 6) - self.centre) / self.spread
        return logistic.sigmoid(np.column_stack([x, np.ones(len(x))]) @ self.weights)


def fit(toxic: list[str], ordinary: list[str], bounds: Bounds = Bounds(), seed: int = 7) -> ToxicityModel:
    """Train both dictionaries on three quarters of the texts and calibrate
    on the rest.  With fewer than 8 different texts of either kind nothing
    tells toxic texts apart, so every score is about 0."""
    order = random.Random(seed)
    toxic, ordinary = (sorted({t for t in texts if t}) for texts in (toxic, ordinary))
    order.shuffle(toxic)
    order.shuffle(ordinary)
    if len(toxic) < 8 or len(ordinary) < 8:
        return ToxicityModel(b"", b"", np.array([0.0] * 6 + [-np.inf]), np.zeros(6), np.ones(6))
    held_toxic, held_ordinary = toxic[::4], ordinary[::4]
    toxic = [t for i, t in enumerate(toxic) if i % 4]
    ordinary = [t for i, t in enumerate(ordinary) if i % 4]
    common = _sample(ordinary, COMMON_BYTES, bounds.windows_of_text, order)
    telling = _telling(toxic, ordinary, bounds, order) or [p for t in toxic for p in windows(t, SNIPPET)]
    usual = [p for t in ordinary for p in windows(t, SNIPPET)]
    usual = order.sample(usual, min(len(usual), len(telling)))
    special, plain = _trained(telling, order), _trained(usual, order)
    model = ToxicityModel(special + common, plain + common, np.zeros(7), np.zeros(6), np.ones(6))
    x = np.array([model.figures(t) for t in held_toxic + held_ordinary])
    y = np.repeat([1.0, 0.0], [len(held_toxic), len(held_ordinary)])
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = logistic.fit(np.column_stack([(x - centre) / spread, np.ones(len(x))]), y)
    return ToxicityModel(model.toxic, model.ordinary, weights, centre, spread)


def train(documents: DataFrame, labels: DataFrame, bounds: Bounds = Bounds()) -> ToxicityModel:
    """A model from `documents` (doc_id, text) and `labels` (doc_id, toxic).

    The dictionaries come from a sample within `bounds`; labelled texts are
    taken in the order of a hash of their ids.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    ids = [known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
           for value, most in ((1, bounds.toxic_texts), (0, bounds.ordinary_texts))]
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - bounds.text_chars, F.lit(0)) + 1).cast("int") + 1
    rows = (documents.select("doc_id", F.substring("text", start, F.lit(bounds.text_chars)).alias("text"))
            .where("text IS NOT NULL")
            .join(F.broadcast(ids[0].unionAll(ids[1])), "doc_id").select("text", "toxic").collect())
    return fit([r["text"] for r in rows if r["toxic"] == 1], [r["text"] for r in rows if r["toxic"] == 0])


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """`documents` with `toxicity`, the probability that its text is toxic.
    Null and empty texts count as one text without windows.  All columns and
    repeated rows stay; an existing column `toxicity` is replaced."""
    held = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(held.value.scores(list(texts)))

    return documents.withColumn("toxicity", toxicity("text"))
