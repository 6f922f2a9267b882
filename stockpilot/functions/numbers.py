"""Brazilian number text to doubles, and the rounding rules of the reports.

Exports write `1.234,50`: dots group thousands and the comma is the decimal
mark.  Every dot is read as a grouping mark, so `12.5` becomes 125; that is
the established reading of these sheets and is kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpilot.functions.text import col_or_lit, trim_ws

# A plain decimal number once grouping dots are gone and the comma became a
# dot: optional sign, digits, optional fraction ("5." and ".5" included).
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Spreadsheet error texts that mean "no value here" in balance-like cells.
MISSING_CELL_TEXTS = ("#VALUE!", "#N/A", "")


def _plain(s: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(s, r"\.", ""), ",", ".")


def _parse_plain(s: Column) -> Column:
    s = _plain(s)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double")).otherwise(F.lit(0.0))


def _quantity_text(c: Column | str) -> Column:
    return F.regexp_replace(F.coalesce(trim_ws(col_or_lit(c)), F.lit("")), r"\.+$", "")


def _amount_text(c: Column | str) -> Column:
    s = F.coalesce(trim_ws(col_or_lit(c)), F.lit(""))
    return F.regexp_replace(F.regexp_replace(s, r"R\$", ""), " ", "")


def is_quantity(c: Column | str) -> Column:
    """Whether `quantity` reads a number, rather than giving 0 for other text."""
    return _plain(_quantity_text(c)).rlike(PLAIN_NUMBER)


def is_amount(c: Column | str) -> Column:
    """Whether `amount` reads a number, rather than giving 0 for other text."""
    return _plain(_amount_text(c)).rlike(PLAIN_NUMBER)


def quantity(c: Column | str) -> Column:
    """Quantity mode: trim, drop trailing dots (`120.`), delete the other
    dots, comma to dot.  Spaces and currency are not removed, so `1 000`
    and `R$ 5` give 0.  Null or anything else gives 0."""
    return F.coalesce(_parse_plain(_quantity_text(c)), F.lit(0.0))


def amount(c: Column | str) -> Column:
    """Amount mode: trim, delete `R$` and every space, delete dots, comma to
    dot.  Errors (`#REF!`), blanks, `nan` and `inf` give 0."""
    return F.coalesce(_parse_plain(_amount_text(c)), F.lit(0.0))


def amount_or_zero_if_missing(c: Column | str) -> Column:
    """Amount of a trimmed cell, but 0 for the error texts `#N/A`,
    `#VALUE!` and blank (bottles and pending-total columns)."""
    t = F.coalesce(trim_ws(col_or_lit(c)), F.lit(""))
    return F.when(t.isin(*MISSING_CELL_TEXTS), F.lit(0.0)).otherwise(amount(t))


# ---------------------------------------------------------------- rounding


def round_half_even_int(x: Column) -> Column:
    """Nearest integer, exact halves to even (2.5 -> 2)."""
    return F.bround(x, 0)


def round1_half_even_scaled(x: Column) -> Column:
    """Scale by ten, round half to even, scale back (0.35 -> 0.4): the
    rule for fill percentages and monthly averages."""
    return F.bround(x * F.lit(10.0), 0) / F.lit(10.0)


def round1_exact(x: Column) -> Column:
    """One decimal from the exact binary value of the double (0.35 -> 0.3,
    since 0.35 is stored slightly below).  `format_number` rounds the exact
    value half to even; its grouping commas are removed before the cast."""
    return F.regexp_replace(F.format_number(x, 1), ",", "").cast("double")


def round1_exact_ties_away(x: Column) -> Column:
    """One decimal from the exact value, exact ties away from zero.  A double
    is an exact tie at one decimal only when it is an odd multiple of 1/4;
    those go through `round` (half up), the rest through `round1_exact`."""
    tie = (F.abs(x * F.lit(4.0)) % F.lit(2.0)) == F.lit(1.0)
    return F.when(tie, F.round(x, 1)).otherwise(round1_exact(x))


def js_round(x: Column) -> Column:
    """Whole number the way a browser's Math.round gives it: floor(x + 0.5)."""
    return F.floor(x + F.lit(0.5))


def trunc_long(x: Column) -> Column:
    """Truncate toward zero to a long."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("long")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is zero (ANSI mode raises otherwise)."""
    return F.try_divide(num, den)
