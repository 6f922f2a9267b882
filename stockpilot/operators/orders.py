"""Cleaning of pending order lines.

All steps are per-row projections and one filter, so the whole load is a
single narrow stage: no shuffle, and the `qty != 0` filter runs right after
the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpilot.functions.dates import order_date_text, parse_order_date
from stockpilot.functions.numbers import (
    MISSING_CELL_TEXTS,
    amount,
    amount_or_zero_if_missing,
    quantity,
)
from stockpilot.functions.text import clean_text, product_key, trim_ws

ORDER_TEXT_COLUMNS_IN = (
    "company", "stage", "order_date", "category", "seller", "customer", "order_id", "project",
    "description", "note", "qty", "on_hand", "on_hand_1", "pending_total", "inbound", "bottles",
    "fill_flag", "qty_sold",
)


def clean_description(c: Column | str) -> Column:
    """Trimmed description without the '¿' left by broken encodings."""
    return trim_ws(F.regexp_replace(clean_text(c), "¿+", ""))


def balance_with_fallback(primary: Column | str, fallback: Column | str) -> Column:
    """The balance cell, or the second balance column when the first holds
    `#VALUE!`, `#N/A` or nothing; `#REF!` and other text give 0."""
    p = clean_text(primary)
    return amount(F.when(p.isin(*MISSING_CELL_TEXTS), clean_text(fallback)).otherwise(p))


def used_balance_fallback(primary: Column | str) -> Column:
    return clean_text(primary).isin(*MISSING_CELL_TEXTS)


def _opt(df: DataFrame, name: str) -> Column:
    """A raw column, or null when the export lacks it (it then reads as '')."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def clean_order_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed order lines from raw text cells, before the zero-quantity drop.

    Two projections: cells are trimmed once, then parsed from the trimmed
    text.  Spark keeps the projections apart where merging them would
    repeat the expensive text work, which also keeps the generated code
    small."""
    texts = [*ORDER_TEXT_COLUMNS_IN]
    trimmed = raw.select(
        F.col("row_seq").cast("long").alias("row_seq"),
        *[clean_text(_opt(raw, n)).alias(n) for n in texts], *keep,
    ).withColumn("description", trim_ws(F.regexp_replace(F.col("description"), "¿+", "")))
    parsed = trimmed.select(
        "*",
        parse_order_date(F.col("order_date")).alias("_date"),
        product_key(F.col("description")).alias("sku_key"),
        quantity(F.col("qty")).alias("_qty"),
    )
    return parsed.select(
        "row_seq", "company", "stage",
        F.col("_date").alias("order_date"),
        F.coalesce(F.date_format(F.col("_date"), "dd/MM/yyyy"), F.col("order_date"))
        .alias("order_date_text"),
        "category", "seller", "customer", "order_id", "project", "description", "sku_key", "note",
        F.col("_qty").alias("qty"),
        balance_with_fallback(F.col("on_hand"), F.col("on_hand_1")).alias("line_on_hand"),
        amount_or_zero_if_missing(F.col("pending_total")).alias("line_pending_total"),
        amount(F.col("inbound")).alias("line_inbound"),
        amount_or_zero_if_missing(F.col("bottles")).alias("line_bottles"),
        "fill_flag",
        amount(F.col("qty_sold")).alias("line_sales"),
        *keep,
    )


def load_order_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean pending order lines: one row per raw row whose quantity parses
    to non-zero (subtotal rows and blanks drop; negative returns stay;
    repeated rows stay separate).  `keep` names raw columns passed through
    unchanged (such as the export stamp)."""
    return clean_order_columns(raw, keep).where(F.col("qty") != 0)


def cleanse_numbers(raw: DataFrame) -> DataFrame:
    """Quantity and amount cells parsed as numbers, 0 for anything else."""
    return raw.select(
        "row_seq",
        quantity("qty").alias("qty"),
        *[amount(n).alias(n) for n in
          ("on_hand", "on_hand_1", "pending_total", "inbound", "bottles", "qty_sold")],
    )


def standardize_dates(raw: DataFrame) -> DataFrame:
    """Inclusion dates read into real dates, unreadable text kept."""
    return raw.select(
        "row_seq",
        parse_order_date("order_date").alias("order_date"),
        order_date_text("order_date").alias("order_date_text"),
    )


def repair_error_cells(raw: DataFrame) -> DataFrame:
    """Balance cells with spreadsheet errors replaced by the fallback column
    or zero, with a flag where the fallback was used."""
    return raw.select(
        "row_seq",
        balance_with_fallback("on_hand", "on_hand_1").alias("line_on_hand"),
        used_balance_fallback("on_hand").alias("used_fallback"),
        amount_or_zero_if_missing("bottles").alias("line_bottles"),
        amount_or_zero_if_missing("pending_total").alias("line_pending_total"),
    )


def normalize_product_keys(raw: DataFrame) -> DataFrame:
    """Match keys for descriptions and customer names."""
    return raw.select(
        "row_seq",
        product_key("description").alias("description_key"),
        product_key("customer").alias("customer_key"),
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Non-null cell count per column in one pass ('' counts as a value);
    a column with none is dropped from the export's usable columns."""
    cols = [c for c in raw.columns]
    counts = raw.agg(*[F.count(F.col(c)).alias(c) for c in cols])
    stack = F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(c))])
    return counts.select(stack.alias("column_name", "non_null_cells")).select(
        "column_name",
        F.col("non_null_cells").cast("long").alias("non_null_cells"),
        (F.col("non_null_cells") > 0).alias("kept"),
    )


def drop_empty_columns(raw: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """The export without its all-null columns.  Only the small profile (one
    row per column) reaches the driver."""
    profile = profile if profile is not None else column_profile(raw)
    kept = {r["column_name"] for r in profile.where("kept").select("column_name").collect()}
    return raw.select(*[c for c in raw.columns if c in kept])


def order_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What differs between two cleaned exports, per order and product: new,
    gone, or more or fewer units.  Lines have no lasting id, so their
    quantities are summed; both exports are summed in one pass."""
    none = F.lit(None).cast("double")
    summed = (before.select("order_id", "sku_key", F.col("qty").alias("qty_before"), none.alias("qty"))
              .unionByName(after.select("order_id", "sku_key", none.alias("qty_before"), "qty"))
              .groupBy("order_id", "sku_key").agg(F.sum("qty_before").alias("qty_before"), F.sum("qty").alias("qty")))
    more = F.col("qty") - F.col("qty_before")
    change = (F.when(F.col("qty_before").isNull(), "new").when(F.col("qty").isNull(), "gone")
              .when(more >= 0.001, "more").when(more <= -0.001, "less"))
    return (summed.withColumn("change", change).where("change IS NOT NULL")
            .select("order_id", "sku_key", "change", "qty_before", "qty"))
