"""Text cleaning and product-key expressions.

Every function returns a Spark Column built from native expressions
(`translate`, `regexp_replace`, `lower`, `split`, `array_sort`), so the work
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _java_class_escape(chars: list[str]) -> str:
    return "".join(f"\\x{{{ord(c):X}}}" for c in chars)


# Characters Python's str.isspace() accepts: ASCII tab/newline/vertical tab/
# form feed/carriage return, the four information separators, space, NEL,
# no-break space, and the Unicode space separators.  Java's `\s` only knows
# six of them, so the class is spelled out.
WHITESPACE_CHARS = [c for c in map(chr, range(0x110000)) if c.isspace()]
WS_CLASS = "[" + _java_class_escape(WHITESPACE_CHARS) + "]"


# Korean syllables are numbered by initial, vowel and final letter.
SYLLABLES = ("\uac00", "\ud7a3")
INITIALS, VOWELS, FINALS = ("".join(map(chr, range(first, first + n)))
                            for first, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))


def _accent_tables() -> tuple[str, str, dict[str, str]]:
    """Canonical decomposition without combining marks, for every composed
    character but Korean syllables: single-character replacements (Ç -> C,
    ã -> a) as two equally long texts, and the few that have several parts.
    Built from `unicodedata` rather than written out."""
    src, dst, several = [], [], {}
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if SYLLABLES[0] <= ch <= SYLLABLES[1]:
            continue
        base = "".join(
            x for x in unicodedata.normalize("NFD", ch) if unicodedata.category(x) != "Mn"
        )
        if base == ch:
            continue
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        elif base:
            several[ch] = base
    return "".join(src), "".join(dst), several


ACCENT_SRC, ACCENT_DST, SEVERAL_PARTS = _accent_tables()

def col_or_lit(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITESPACE = "".join(WHITESPACE_CHARS)


def trim_ws(c: Column | str) -> Column:
    """Trim any Unicode white space at both ends (Spark's one-argument trim
    only strips the ASCII space, so the whole set is passed)."""
    return F.trim(col_or_lit(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """A text cell as the reports use it: trimmed, null as ''."""
    return F.coalesce(trim_ws(c), F.lit(""))


def _in_parts(ch: Column) -> Column:
    """A character that is composed of several letters, as these letters."""
    n = F.ascii(ch) - ord(SYLLABLES[0])
    syllable = F.concat(F.substring(F.lit(INITIALS), F.floor(n / 588).cast("int") + 1, F.lit(1)),
                        F.substring(F.lit(VOWELS), F.floor(n % 588 / 28).cast("int") + 1, F.lit(1)),
                        F.when(n % 28 > 0, F.substring(F.lit(FINALS), n % 28, F.lit(1))).otherwise(""))
    parts = F.create_map(*[F.lit(x) for pair in SEVERAL_PARTS.items() for x in pair])
    return F.when(ch.between(*SYLLABLES), syllable).otherwise(F.coalesce(F.element_at(parts, ch), ch))


def strip_accents(c: Column | str) -> Column:
    """Remove accents: map composed letters to their base letters, then
    drop combining marks left by already-decomposed input."""
    text = F.translate(col_or_lit(c), ACCENT_SRC, ACCENT_DST)
    # Only scripts beyond the Latin, Greek and Cyrillic ones have such characters.
    other_script = f"[{_java_class_escape([min(SEVERAL_PARTS)])}-\\x{{10FFFF}}]"
    text = F.when(text.rlike(other_script), F.array_join(F.transform(F.split(text, ""), _in_parts), "")).otherwise(text)
    return F.regexp_replace(text, r"\p{Mn}", "")


def product_key(c: Column | str) -> Column:
    """Match key of free-typed text: accents removed, lower-cased, trimmed,
    white-space runs collapsed to one space, then every '¿' and '?' deleted
    (deleting after collapsing can leave two adjacent spaces, as intended).
    Null gives ''."""
    x = F.lower(strip_accents(F.coalesce(col_or_lit(c), F.lit(""))))
    x = F.trim(F.translate(x, WHITESPACE, " " * len(WHITESPACE)), F.lit(" "))
    x = F.regexp_replace(x, "  +", " ")
    return F.translate(x, "¿?", "")


def token_sorted(c: Column | str) -> Column:
    """Split on white space, sort the tokens by code point and join them with
    single spaces: the word-order-free form the fuzzy matcher compares."""
    tokens = F.split(trim_ws(col_or_lit(c)), f"{WS_CLASS}+")
    tokens = F.filter(tokens, lambda t: F.length(t) > 0)
    return F.array_join(F.array_sort(tokens), " ")


def search_blob(*cols: Column | str) -> Column:
    """Fields joined by single spaces and lower-cased, so a search term may
    span two adjacent fields; accents are kept."""
    return F.lower(F.concat_ws(" ", *[F.coalesce(col_or_lit(c).cast("string"), F.lit("")) for c in cols]))


# ---------------------------------------------------------------- SQL text
# The same cleaning rules as DuckDB expressions, for reference SQL that
# states a job's result independently of Spark.

SQL_WHITESPACE = " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)


def sql_clean_text(expr: str) -> str:
    """DuckDB form of `clean_text`: Unicode-trimmed, null as ''."""
    return f"coalesce(trim({expr}, {SQL_WHITESPACE}), '')"


def sql_product_key(expr: str) -> str:
    """DuckDB form of `product_key`."""
    spaces = "' " + " " * (len(WHITESPACE_CHARS) - 1) + "'"
    x = f"lower(strip_accents(coalesce({expr}, '')))"
    x = f"trim(translate({x}, {SQL_WHITESPACE}, {spaces}), ' ')"
    x = f"regexp_replace({x}, '  +', ' ', 'g')"
    return f"regexp_replace({x}, '[¿?]+', '', 'g')"
