"""Personal data in texts: e-mail and IP addresses, card and phone numbers, secrets.

Well-formed data are found by fixed patterns and always reported.  Anything
else that could be such data is a candidate: other spellings of addresses,
every number of 7 to 19 digits, and every long run of mixed letters and
digits.  Labelers vote on each or abstain: a check of its format, a gazetteer
of words that announce such data, and the characters around it.
Expectation-maximisation over all votes estimates how far each labeler can be
trusted, with the well-formed data as known cases.  A classifier trained on
the resulting probabilities decides about the candidates from their votes and
shape.

Votes and shape are small codes, so the corpus is summed up as counts of
code combinations; only these reach the driver.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpilot.llm import arrays, logistic
from stockpilot.llm.scratch import written

#: Kinds with a fixed pattern, and all kinds.
WELL_FORMED = ("email", "ip", "card", "phone")
KINDS = (*WELL_FORMED, "secret")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPELLED_AT = re.compile(r" ?[(\[] ?at ?[)\]] ?(?=[A-Za-z0-9])", re.IGNORECASE)
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[A-Za-z0-9-]+)+", re.IGNORECASE)
_IP6 = re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Za-z:])")
_NUMBER = re.compile(r"(?<![0-9A-Za-z+(])\(?[0-9](?:[ ()./_-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")
_MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+")

_TOP_LEVEL = re.compile(r"(?:\.|dot ?[)\]]) ?[A-Za-z]{2,}$", re.IGNORECASE)
_CALLABLE = re.compile(r"\([0-9]{2,4}\) ?[0-9]{3,5}[ .-]?[0-9]{3,4}|[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}")
_WHOLE = re.compile(rf"(?:{_CALLABLE.pattern}|[0-9]{{4}}([ ./_-])(?:[0-9]{{4}}\2){{2}}[0-9]{{4}})(?= )")
_DATE = re.compile(r"(?:19|20)[0-9]{2}[./-]?[01][0-9][./-]?[0-3][0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}")
_SWITCH = re.compile(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
_ASSIGNED = re.compile(r"[=:] ?[\"']?$")

#: Words that announce the data, in the languages of the corpus.
ANNOUNCING = {
    "email": ("mail", "contact", "write", "contacto", "kontakt", "correo"),
    "ip": ("ip", "server", "host", "address", "adresse", "servidor"),
    "card": ("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "telefon", "téléphone", "teléfono"),
    "secret": ("token", "key", "secret", "password", "passwort", "contraseña", "clave"),
}
_ANNOUNCED = {kind: re.compile(r"\b(?:e-?)?(?:" + "|".join(words) + r")\b", re.IGNORECASE)
              for kind, words in ANNOUNCING.items()}

LABELERS = 3


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _before(text: str, at: int, floor: int) -> int:
    """Where the local part of an address that ends at `at` begins."""
    start = at
    while start > floor and text[start - 1] in _LOCAL:
        start -= 1
    return start


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all well-formed data, in order."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = _before(text, at, end)
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _possible(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans that may be personal data, whatever speaks for or against it."""
    for m in _SPELLED_AT.finditer(text):
        start, domain = _before(text, m.start(), 0), _SPELLED_DOMAIN.match(text, m.end())
        if start < m.start() and domain:
            yield start, 0, domain.end()
    if ":" in text:
        for m in _IP6.finditer(text):
            yield m.start(), 1, m.end()
    for m in _NUMBER.finditer(text):
        # A number in a usual layout ends there, even if another one follows.
        m = _WHOLE.match(text, m.start()) or m
        yield m.start(), 2 if sum(map(str.isdigit, m[0])) >= 12 else 3, m.end()
    for m in _MIXED.finditer(text):
        yield m.start(), 4, m.end()


def _format(span: str, kind: int, digits: str) -> int:
    """The format labeler: 0 no, 1 no vote, 2 yes."""
    if kind == 0:
        return 2 if _TOP_LEVEL.search(span) else 0
    if kind == 1:
        return 2
    if kind == 2:
        return 2 if luhn(digits) else 0
    if kind == 3:
        return (0 if _DATE.match(span) or len(set(digits)) < 3
                else 2 if span[0] == "+" or _CALLABLE.fullmatch(span) else 1)
    return 2 if 6 * len(_SWITCH.findall(span)) >= len(span) else 0


def _code(text: str, start: int, kind: int, end: int) -> str:
    """Votes of the labelers (0 no, 1 none, 2 yes) and the shape of a span."""
    span = text[start:end]
    digits = "".join(c for c in span if "0" <= c <= "9")
    announced = bool(_ANNOUNCED[KINDS[kind]].search(text, max(0, start - 40), start))
    near = text[max(0, start - 2):start] + text[end:end + 2]
    if kind == 4:
        around = 2 if _ASSIGNED.search(text[max(0, start - 3):start]) else 0 if re.search(r"[/.?&#]", near) else 1
    else:
        around = 0 if re.search(r"[0-9=$€£#%/]", near) else 2 if not near.strip(" \n.,;:|") else 1
    return (f"{kind}{_format(span, kind, digits)}{2 if announced else 1}{around}"
            f"{min(9, len(digits) // 3)}{int(' ' in span)}")


def candidates(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, str]]]:
    """Well-formed data, and all spans to vote on: these and the possible ones
    that touch neither them nor an earlier one."""
    base = well_formed(text)
    voted = [(*span, _code(text, *span) + "b") for span in base]
    starts, reach, last = [s for s, _, _ in base], list(accumulate((e for _, _, e in base), max)), 0
    for start, kind, end in sorted(_possible(text)):
        before = bisect_left(starts, end)
        if start >= last and not (before and reach[before - 1] > start):
            voted.append((start, kind, end, _code(text, start, kind, end) + "c"))
            last = end
    return base, voted


def reliabilities(votes: np.ndarray, counts: np.ndarray, known: np.ndarray,
                  rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote combinations and their counts:
    the probability that each is personal data, and per labeler how often its
    votes are yes on data that are not and that are personal.

    `known` marks combinations that surely are personal data; they say nothing
    about how common it is among the others.  Every labeler is taken to be
    right more often than not until the votes say otherwise: this belief
    weighs as much as a hundredth of all rows.
    """
    belief = counts.sum() / 100 * np.array([0.3, 0.7])
    yes, no = votes == 2, votes == 0
    truth = np.where(known, 1.0, 0.5 + (votes - 1).mean(axis=1) / 2.5)
    for _ in range(rounds):
        weight = np.stack([(1 - truth) * counts, truth * counts])
        said_yes = weight @ yes + belief[:, None]
        table = said_yes / (said_yes + weight @ no + belief[::-1, None])
        share = (weight[:, ~known].sum(axis=1) + 1) / (counts[~known].sum() + 2)
        odds = (np.log(share[1] / share[0]) + yes @ np.log(table[1] / table[0])
                + no @ np.log((1 - table[1]) / (1 - table[0])))
        truth = np.where(known, 1.0, logistic.sigmoid(odds))
    return truth, table.T


def accepted(codes: list[str], counts: list[int]) -> list[str]:
    """Codes of candidates that the classifier takes for personal data."""
    if not codes:
        return []
    values = np.array([[int(c) for c in code[:6]] for code in codes])
    weight = np.array(counts, dtype=float)
    truth, _ = reliabilities(values[:, 1:1 + LABELERS], weight, np.array([code.endswith("b") for code in codes]))
    parts = [values[:, [i]] == np.arange(10) for i in range(6)]
    x = np.concatenate([*parts, np.ones((len(codes), 1))], axis=1).astype(float)
    # Each combination counts by the logarithm of its frequency, so that a few common ones don't decide alone.
    scale = 1 + np.log(weight)
    repeated = np.repeat(np.arange(len(codes)), np.ceil(scale).astype(int))
    weights = logistic.fit(x[repeated], truth[repeated])
    probability = logistic.sigmoid(x @ weights)
    return [code for code, p in zip(codes, probability, strict=True) if p >= 0.5 and code.endswith("c")]


_SPANS = "array<struct<start:int,kind:int,end:int>>"
_PLACES = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
_ARROW_SPANS = pa.list_(pa.struct(_PLACES))
_ARROW_VOTED = pa.list_(pa.struct([*_PLACES, ("code", pa.string())]))


def find(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every text of `documents` (doc_id, text).

    Returns doc_id, base (well-formed data) and spans (these and the added
    ones), as arrays of (start, kind, end) in order; places count code
    points, `kind` is a place in KINDS.  Null and empty texts have none.
    Repeated rows are searched one by one; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            found = [candidates(text or "") for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 pa.array([[dict(start=s, kind=k, end=e) for s, k, e in base] for base, _ in found], _ARROW_SPANS),
                 pa.array([[dict(start=s, kind=k, end=e, code=c) for s, k, e, c in voted] for _, voted in found],
                          _ARROW_VOTED)],
                names=["doc_id", "base", "voted"])

    scanned = written(documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, base {_SPANS}, voted array<struct<start:int,kind:int,end:int,code:string>>"),
        "personal-data")
    seen = scanned.select(F.explode("voted.code").alias("code")).groupBy("code").count().orderBy("code").collect()
    chosen = accepted([r["code"] for r in seen], [r["count"] for r in seen])
    added = F.transform(F.filter("voted", lambda v: v["code"].isin(chosen)),
                        lambda v: F.struct(v["start"].alias("start"), v["kind"].alias("kind"), v["end"].alias("end")))
    return scanned.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))
