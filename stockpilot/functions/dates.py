"""Order inclusion dates written in several styles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpilot.functions.text import clean_text

# Accepted layouts, tried in this order; the whole text must match.
# Each entry: pattern and the group numbers of (year, month, day).
DATE_LAYOUTS = (
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", (3, 2, 1)),  # d/m/yyyy
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3)),  # yyyy-m-d
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", (3, 2, 1)),  # d-m-yyyy
)


def _layout_date(text: Column, pattern: str, groups: tuple[int, int, int]) -> Column:
    y, m, d = (F.regexp_extract(text, pattern, g) for g in groups)
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_order_date(c: Column | str) -> Column:
    """The first layout that reads the trimmed text as a real calendar date
    (31/02/2026 is not one), else null."""
    text = clean_text(c)
    return F.coalesce(*[_layout_date(text, p, g) for p, g in DATE_LAYOUTS])


def order_date_text(c: Column | str) -> Column:
    """The parsed date as dd/mm/yyyy, or the trimmed text when unreadable."""
    return F.coalesce(F.date_format(parse_order_date(c), "dd/MM/yyyy"), clean_text(c))
