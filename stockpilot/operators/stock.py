"""Stock snapshots: cleaning, family filters, latest snapshot per company and
consolidation across companies.

The "latest row per (company, key)" and "first labels per key" choices are
aggregates (`max_by` over an ordering struct) rather than windows: they
combine partially on the map side, so a product that owns a large share of
the snapshot rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockpilot.functions.numbers import amount
from stockpilot.functions.text import clean_text, product_key, sql_clean_text, sql_product_key

STOCK_LABELS = ("company", "code", "description", "brand", "model", "family", "period", "control")
STOCK_AMOUNTS = (
    "on_hand", "future_stock", "outbound", "inbound", "sales", "min_stock",
    "purchase_need", "unit_cost", "painted", "bottles",
)

# Family names that mark materials rather than finished goods: bottles, raw
# material, components, packaging and supplies.  Matched as lower-case
# substrings without removing accents.
MATERIAL_FAMILY_TERMS = ("frasco", "materia", "componente", "embalagem", "insumo")

SUMMED_MEASURES = (
    "on_hand", "future_stock", "outbound", "inbound", "sales", "min_stock",
    "purchase_need", "painted", "bottles",
)


def clean_stock_snapshots(raw: DataFrame) -> DataFrame:
    """Typed, keyed snapshot rows; rows with a blank description drop; sales
    (exported as a negative amount) made non-negative."""
    labels = [clean_text(n).alias(n) for n in STOCK_LABELS]
    amounts = [
        (F.abs(amount(n)) if n == "sales" else amount(n)).alias(n) for n in STOCK_AMOUNTS
    ]
    out = raw.select(F.col("row_seq").cast("long").alias("row_seq"), *labels, *amounts)
    out = out.where(F.col("description") != "")
    return out.select(
        "row_seq", "company", "code", "description",
        product_key("description").alias("sku_key"),
        "brand", "model", "family", "period", "control", *STOCK_AMOUNTS,
    )


def exclude_material_families(snapshots: DataFrame,
                              terms: tuple[str, ...] = MATERIAL_FAMILY_TERMS) -> DataFrame:
    """Finished goods only: drop rows whose lower-cased family contains a
    material term.  Blank families stay."""
    fam = F.lower(F.col("family"))
    hit = F.lit(False)
    for t in terms:
        hit = hit | fam.contains(t)
    return snapshots.where(~hit)


def filter_controlled_goods(snapshots: DataFrame, family: str, flag: str) -> DataFrame:
    """Rows of the controlled finished-goods family that carry the
    stock-control flag; both comparisons exact and case-sensitive."""
    return snapshots.where((F.col("family") == family) & (F.col("control") == flag))


def snapshot_rank(period: str = "period") -> Column:
    """Ordering of snapshot rows, greatest first: period compared as text,
    then balance, then the earlier export row."""
    return F.struct(F.col(period), F.col("on_hand"), -F.col("row_seq"))


def latest_stock_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per (company, sku_key): the winner of `snapshot_rank`, with
    `superseded` = how many other rows it beat."""
    value_cols = [c for c in snapshots.columns if c not in ("company", "sku_key")]
    best = F.max_by(F.struct(*value_cols), snapshot_rank())
    return (
        snapshots.groupBy("company", "sku_key")
        .agg(best.alias("_w"), (F.count(F.lit(1)) - 1).alias("superseded"))
        .select("company", "sku_key", "_w.*", "superseded")
    )


def consolidate_stock(latest: DataFrame, label_cols=("description", "code", "brand", "model", "family"),
                      summed=SUMMED_MEASURES, mean_cost: bool = True) -> DataFrame:
    """One row per sku_key across companies: summed measures, plain mean of
    unit cost (zeros count), labels from the first row by `snapshot_rank`."""
    aggs = [F.sum(c).alias(c) for c in summed]
    if mean_cost:
        aggs.append(F.avg("unit_cost").alias("unit_cost"))
    aggs.append(F.max_by(F.struct(*label_cols), snapshot_rank()).alias("_l"))
    return latest.groupBy("sku_key").agg(*aggs).select(
        "sku_key", *[F.col(f"_l.{c}").alias(c) for c in label_cols],
        *summed, *(["unit_cost"] if mean_cost else []),
    )


LOAD_STOCK_COLUMNS = (
    "sku_key", "description", "code", "brand", "model", "family", "on_hand", "future_stock",
    "outbound", "inbound", "sales", "min_stock", "purchase_need", "unit_cost", "painted",
    "bottles",
)


def load_stock(raw: DataFrame, terms: tuple[str, ...] = MATERIAL_FAMILY_TERMS) -> DataFrame:
    """Consolidated finished-goods stock, one row per product key."""
    latest = latest_stock_snapshot(exclude_material_families(clean_stock_snapshots(raw), terms))
    return consolidate_stock(latest).select(*LOAD_STOCK_COLUMNS)


def distinct_stock_rows(raw: DataFrame) -> DataFrame:
    """Rows repeated in every exported cell collapse to the first one;
    `copies` counts them.  Raw text is compared, null equal to null."""
    content = [c for c in raw.columns if c != "row_seq"]
    return raw.groupBy(*content).agg(
        F.min("row_seq").alias("row_seq"), F.count(F.lit(1)).alias("copies")
    ).select("row_seq", "copies")


def period_month(c: str = "period") -> Column:
    """First day of the month that a period names: `2026-9`, `09/2026` or
    `15/09/2026`.  Anything else, impossible dates included, gives null."""
    parts = F.split(F.when(F.col(c).rlike("^[0-9]{4}-[0-9]{1,2}$"), F.concat(c, F.lit("-1")))
                    .when(F.col(c).rlike("^[0-9]{1,2}/[0-9]{4}$"), F.regexp_replace(c, "(.+)/(.+)", "$2-$1-1"))
                    .when(F.col(c).rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                          F.regexp_replace(c, "(.+)/(.+)/(.+)", "$3-$2-$1")), "-")
    iso = F.concat_ws("-", parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0"))
    return F.trunc(iso.try_cast("date"), "month")


def before_month(raw: DataFrame, month: dt.date) -> DataFrame:
    """Raw snapshot rows whose period names a month before `month`."""
    return (raw.withColumn("_period", clean_text("period"))
            .where(period_month("_period") < F.lit(month.replace(day=1))).drop("_period"))


def stock_movement(snapshots: DataFrame) -> DataFrame:
    """Change of each product's balance in each company from one snapshot
    month to the next that exists.  Of several rows of a month the greatest
    balance counts, so repeats and other spellings never add up."""
    monthly = (snapshots.withColumn("month", period_month()).where("month IS NOT NULL")
               .groupBy("company", "sku_key", "month")
               .agg(F.max("on_hand").alias("on_hand"), F.count(F.lit(1)).alias("snapshots")))
    before = Window.partitionBy("company", "sku_key").orderBy("month")
    return (monthly.withColumn("previous_month", F.lag("month").over(before))
            .withColumn("previous_on_hand", F.lag("on_hand").over(before))
            .where("previous_month IS NOT NULL")
            .select("company", "sku_key", "month", "previous_month", "previous_on_hand", "on_hand",
                    (F.col("on_hand") - F.col("previous_on_hand")).alias("change"), "snapshots"))


def company_stock_position(latest: DataFrame) -> DataFrame:
    """Per holding company: products held at the latest period, total
    balance, products at or below zero and below zero."""
    return latest.groupBy("company").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("on_hand").alias("on_hand"),
        F.count_if(F.col("on_hand") <= 0).alias("stocked_out"),
        F.count_if(F.col("on_hand") < 0).alias("negative"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed `stock_snapshots` table that state what
# some of the jobs above return; tests compare the jobs with them.

STOCK_SNAPSHOT_COLUMNS_SQL = ", ".join(
    ("company", "code", "description", "brand", "model", "family", "period", "control",
     "on_hand", "future_stock", "outbound", "inbound", "sales", "min_stock",
     "purchase_need", "unit_cost", "painted", "bottles"))

DISTINCT_STOCK_ROWS_SQL = f"""
SELECT min(row_seq) AS row_seq, count(*) AS copies
FROM stock_snapshots
GROUP BY {STOCK_SNAPSHOT_COLUMNS_SQL}
"""

_CLEAN_LABELS_SQL = f"""
SELECT row_seq,
       {sql_clean_text("description")} AS description,
       {sql_clean_text("family")} AS family,
       {sql_clean_text("company")} AS company,
       {sql_clean_text("period")} AS period,
       {sql_clean_text("control")} AS control
FROM stock_snapshots
"""

FINISHED_GOODS_ROWS_SQL = f"""
SELECT row_seq, {sql_product_key("description")} AS sku_key, family
FROM ({_CLEAN_LABELS_SQL})
WHERE description <> ''
  AND NOT ({" OR ".join(f"contains(lower(family), '{t}')" for t in MATERIAL_FAMILY_TERMS)})
"""

CONTROLLED_GOODS_ROWS_SQL = f"""
SELECT row_seq, {sql_product_key("description")} AS sku_key, company, period
FROM ({_CLEAN_LABELS_SQL})
WHERE description <> '' AND family = 'Acabado' AND control = 'CONTROLE'
"""
