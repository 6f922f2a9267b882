"""Report roll-ups over classified lines, allocation, bottlenecks and
controlled stock: KPIs, volumes, top-k lists, drill-down groupings,
searches, facets, bands and display positions.

Roll-ups are plain `groupBy` aggregates; "first line of a group" is
`min_by` over an explicit ordering, so results never depend on the order
rows happen to arrive in.  Top-k lists use `orderBy(...).limit(k)`, which
Spark runs as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockpilot.functions.numbers import (
    js_round,
    round1_exact_ties_away,
    round1_half_even_scaled,
    safe_ratio,
    trunc_long,
)
from stockpilot.functions.text import search_blob, sql_clean_text
from stockpilot.operators.planning import BOTTLENECK_STATES
from stockpilot.operators.sequencing import DEFAULT_BLOCK_ROWS, blocked_running_scan
from stockpilot.session import reliable_checkpoint

# Placeholder labels of the drill-down views for blank values.
NO_ORDER_LABEL = "(sem pedido)"
NO_PRODUCT_LABEL = "(sem produto)"
NO_BRAND_LABEL = "(sem marca)"
NO_MODEL_LABEL = "(sem modelo)"

EPOCH = "1970-01-01"


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def executive_kpis(lines: DataFrame) -> DataFrame:
    """One row of headline figures; an empty input gives zeros.  Lines are
    first reduced per product key (map-side combined), then the key rows
    are reduced to the single row."""
    st = F.col("status")
    per_key = lines.groupBy("sku_key").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("qty").alias("_qty"),
        F.sum("fillable").alias("_fillable"),
        F.count_if(st == "A").alias("_a"),
        F.count_if(st == "B").alias("_b"),
        F.count_if(st.isin("C", "F")).alias("_cf"),
        F.count_if(st == "D").alias("_d"),
        F.count_if(st == "E").alias("_e"),
        F.count_if(st == "G").alias("_g"),
        F.min_by("on_hand", "row_seq").alias("_first_on_hand"),
    )
    totals = per_key.agg(
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("skus"),
        F.sum("_qty").alias("_qty"),
        F.sum("_fillable").alias("_fillable"),
        *[F.sum(f"_{c}").alias(o) for c, o in
          (("a", "a"), ("b", "b"), ("cf", "c_or_f"), ("d", "d"), ("e", "e"), ("g", "g"))],
        F.count_if(F.col("_first_on_hand") <= 0).alias("stockouts"),
    )
    units = trunc_long(F.coalesce(F.col("_qty"), F.lit(0.0)))
    fill = F.when(units > 0, round1_half_even_scaled(
        F.col("_fillable") / F.col("_qty") * F.lit(100.0))).otherwise(F.lit(0.0))
    counts = ["lines", "a", "b", "c_or_f", "d", "e", "g"]
    return totals.select(
        *[_zero_if_null(c).cast("long").alias(c) for c in counts[:1]],
        F.col("skus").cast("long").alias("skus"), units.alias("units"),
        *[_zero_if_null(c).cast("long").alias(c) for c in counts[1:]],
        F.col("stockouts").cast("long").alias("stockouts"), fill.alias("fill_pct"))


def run_summary(lines: DataFrame) -> DataFrame:
    """Counts printed at the end of a run."""
    mt = F.col("match_type")
    return lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_distinct("sku_key").alias("skus"),
        F.count_if(mt.isin("exact", "fuzzy")).alias("matched_lines"),
        F.count_if(mt == "fuzzy").alias("fuzzy_lines"),
        F.count_if(mt == "none").alias("unmatched_lines"),
        F.count_distinct(F.when(mt == "none", F.col("description"))).alias("unmatched_descriptions"),
        F.count_if(F.col("contested")).alias("contested_lines"),
    )


def volume_by_dimension(lines: DataFrame) -> DataFrame:
    """Quantity and line count by stage, by company and by seller in one
    pass (grouping sets); '' is a group of its own."""
    g = lines.groupingSets([["stage"], ["company"], ["seller"]], "stage", "company", "seller").agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("lines"),
        F.grouping_id("stage", "company", "seller").alias("_gid"))
    dim = (F.when(F.col("_gid") == 3, "stage").when(F.col("_gid") == 5, "company")
           .otherwise("seller"))
    val = (F.when(F.col("_gid") == 3, F.col("stage")).when(F.col("_gid") == 5, F.col("company"))
           .otherwise(F.col("seller")))
    return g.select(dim.alias("dimension"), val.alias("value"), "qty", "lines")


def status_distribution(lines: DataFrame) -> DataFrame:
    return lines.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def _top(df: DataFrame, key: str, value: str, k: int, name: str) -> DataFrame:
    top = (df.groupBy(key).agg(F.sum(value).alias(name))
           .orderBy(F.col(name).desc(), F.col(key).asc()).limit(k))
    w = Window.orderBy(F.col(name).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, name)


def top_short_products(lines: DataFrame, k: int = 5) -> DataFrame:
    return _top(lines.where(F.col("shortage") > 0), "description", "shortage", k, "shortage")


def top_short_customers(lines: DataFrame, k: int = 5) -> DataFrame:
    return _top(lines.where(F.col("shortage") > 0), "customer", "shortage", k, "shortage")


def top_customers_by_volume(lines: DataFrame, k: int = 10) -> DataFrame:
    return _top(lines, "customer", "qty", k, "qty")


def order_group(c: str = "order_id") -> Column:
    return F.when(F.col(c) == "", F.lit(NO_ORDER_LABEL)).otherwise(F.col(c))


def _view_date_rank() -> Column:
    """Ordering of lines in the order view: date with missing dates as
    1970-01-01, then row_seq."""
    return F.struct(F.coalesce(F.col("order_date"), F.lit(EPOCH).cast("date")), F.col("row_seq"))


def order_rollup(lines: DataFrame) -> DataFrame:
    """Lines grouped into orders (blank ids form one group)."""
    header = F.min_by(F.struct("company", "customer", "seller", "order_date_text", "stage"),
                      _view_date_rank())
    g = lines.withColumn("order_group", order_group()).groupBy("order_group").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"),
        F.sum("fillable").alias("fillable"), F.sum("shortage").alias("shortage"),
        header.alias("_h"))
    fill = F.when(F.col("qty") > 0, js_round(F.col("fillable") / F.col("qty") * F.lit(100.0))
                  ).otherwise(F.lit(0)).cast("long")
    return g.select("order_group", "lines", "qty", "fillable", "shortage", fill.alias("fill_pct"),
                    "_h.*")


def number_order_lines(lines: DataFrame, allocation: DataFrame,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Position of each line in its order (date, missing dates as 1970,
    then row_seq), and of each allocation row in its description group
    (sku_key, then queue position).  Both use the blocked scan, so a huge
    order or a best-selling description is numbered by many tasks."""
    day = F.unix_date(F.coalesce(F.col("order_date"), F.lit(EPOCH).cast("date")))
    by_order = (lines.select("row_seq", "order_date", order_group().alias("order_group"),
                             F.lit(1).alias("_one"))
                .withColumn("_day", day)
                .withColumn("_slice", F.floor(F.col("row_seq") / F.lit(block_rows))))
    numbered = blocked_running_scan(by_order, ["order_group"], ["_day", "_slice"], "row_seq", "_one")
    numbered = numbered.select("row_seq", "order_group", F.col("pos").cast("int").alias("line_pos"))
    by_desc = (allocation.select("row_seq", "description", "sku_key", "queue_pos",
                                 F.lit(1).alias("_one"))
               .withColumn("_slice", F.floor(F.col("queue_pos") / F.lit(block_rows))))
    alloc = blocked_running_scan(by_desc, ["description"], ["sku_key", "_slice"], "queue_pos", "_one")
    alloc = alloc.select("row_seq", F.col("pos").cast("int").alias("alloc_pos"))
    return numbered.join(alloc, "row_seq", "left")


def allocation_rollup(allocation: DataFrame) -> DataFrame:
    """Per contested description: first row's available stock and company,
    total demand, lines, and whether demand exceeds stock."""
    g = (allocation.withColumn("product_group", F.when(F.col("description") == "",
                                                       F.lit(NO_PRODUCT_LABEL))
                               .otherwise(F.col("description")))
         .groupBy("product_group").agg(
             F.min_by(F.struct("available", "company"), F.struct("sku_key", "queue_pos")).alias("_f"),
             F.sum("qty").alias("demand"), F.count(F.lit(1)).alias("lines")))
    return g.select("product_group", F.col("_f.available").alias("available"),
                    F.col("demand").cast("long").alias("demand"), "lines",
                    F.col("_f.company").alias("company"),
                    (F.col("demand") > F.col("_f.available")).alias("over_demand"))


def bottleneck_rollup(bottlenecks: DataFrame) -> DataFrame:
    """Products and total gap per state, ranked in display order."""
    rank = F.array_position(F.array(*[F.lit(s) for s in BOTTLENECK_STATES]), F.col("state"))
    return bottlenecks.groupBy("state").agg(
        F.count(F.lit(1)).alias("products"), F.sum("gap").alias("total_gap")
    ).select("state", rank.cast("int").alias("state_rank"), "products", "total_gap")


def action_plan_counts(plan: DataFrame, company: str = "") -> DataFrame:
    """Lines per work list, optionally for one company."""
    rows = plan.where(F.col("company") == company) if company else plan
    return rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("lines"))


def brand_rollup(controlled: DataFrame) -> DataFrame:
    """Controlled stock per brand: products, balance, future stock, models
    and coverage from summed six-month sales."""
    brand = F.when(F.col("brand") == "", F.lit(NO_BRAND_LABEL)).otherwise(F.col("brand"))
    model = F.when(F.col("model") == "", F.lit(NO_MODEL_LABEL)).otherwise(F.col("model"))
    g = controlled.withColumn("brand_label", brand).withColumn("_model", model).groupBy(
        "brand_label").agg(
        F.count(F.lit(1)).alias("products"), F.count_distinct("_model").alias("models"),
        F.sum("on_hand").alias("on_hand"), F.sum("future_stock").alias("future_stock"),
        F.sum("avg_6m").alias("_avg"))
    cov = F.when(F.col("_avg") > 0,
                 round1_exact_ties_away(safe_ratio(F.col("on_hand"), F.col("_avg"))))
    return g.select("brand_label", "products", "models", "on_hand", "future_stock",
                    cov.alias("coverage_months"))


def text_filter(df: DataFrame, text: str, fields: list[str]) -> DataFrame:
    """Literal, case-insensitive, accent-sensitive search over the fields
    joined by spaces; an empty text turns the test off."""
    if not text:
        return df
    return df.where(search_blob(*fields).contains(text.lower()))


def search_order_lines(lines: DataFrame, text: str = "", status: str = "", company: str = "",
                       seller: str = "", priority: str = "") -> DataFrame:
    out = text_filter(lines, text, ["order_id", "customer", "description", "seller"])
    if status:
        out = out.where(F.col("status") == status)
    if company:
        out = out.where(F.col("company") == company)
    if seller:
        out = out.where(F.col("seller") == seller)
    if priority:
        out = out.where(F.col("priority").cast("string") == priority)
    return out.select("row_seq", "order_id", "customer", "description", "seller", "company",
                      "status", "priority", "qty", "fillable", "shortage")


def search_allocation(allocation: DataFrame, text: str = "", company: str = "") -> DataFrame:
    out = text_filter(allocation, text, ["description", "customer", "order_id"])
    if company:
        out = out.where(F.col("company") == company)
    return out.select("row_seq", "sku_key", "queue_pos", "description", "customer", "order_id",
                      "company", "qty", "allocated", "shortage")


def search_bottlenecks(bottlenecks: DataFrame, text: str = "", company: str = "") -> DataFrame:
    out = text_filter(bottlenecks, text, ["description", "brand", "state"])
    if company:
        out = out.where(F.col("company") == company)
    return out.select("sku_key", "description", "brand", "company", "state", "gap",
                      "coverage_months")


def search_controlled_stock(controlled: DataFrame, text: str = "") -> DataFrame:
    out = text_filter(controlled, text, ["description", "brand", "model"])
    return out.select("sku_key", "description", "brand", "model", "on_hand", "avg_6m",
                      "coverage_months")


def facet_values(orders: DataFrame) -> DataFrame:
    """Filter choices: companies in code-point order, sellers in first-seen
    order.  One small window each over the distinct values."""
    comp = orders.where(F.col("company") != "").select("company").distinct()
    comp = comp.select(F.lit("company").alias("facet"), F.col("company").alias("value"),
                       F.row_number().over(Window.orderBy("company")).cast("int").alias("pos"))
    sel = orders.where(F.col("seller") != "").groupBy("seller").agg(F.min("row_seq").alias("_f"))
    sel = sel.select(F.lit("seller").alias("facet"), F.col("seller").alias("value"),
                     F.row_number().over(Window.orderBy("_f")).cast("int").alias("pos"))
    return comp.unionByName(sel)


# DuckDB statement over `order_lines` and `company_tags` stating what
# `tag_companies` returns for the companies of the order export.
COMPANY_CODES_SQL = f"""
WITH companies AS (
  SELECT DISTINCT {sql_clean_text("company")} AS company FROM order_lines
),
hits AS (
  SELECT c.company, coalesce(t.code, '') AS code,
         row_number() OVER (PARTITION BY c.company ORDER BY t.rule_seq) AS rn
  FROM companies c JOIN company_tags t
    ON contains(lower(c.company), lower(coalesce(t.pattern, '')))
)
SELECT c.company,
       CASE WHEN c.company = '' THEN ''
            ELSE coalesce(h.code, upper(substr(c.company, 1, 4))) END AS code
FROM companies c LEFT JOIN hits h ON h.company = c.company AND h.rn = 1
"""


def tag_companies(companies: DataFrame, rules: DataFrame) -> DataFrame:
    """Short code per distinct company: that of the first rule whose pattern
    occurs in the name, whatever the case, else the first four characters in
    capitals; blank stays blank.

    Names are cut into pieces as long as the patterns are, so that any
    number of rules is found by an equi-join.  An empty pattern fits every
    name that isn't blank."""
    rules = rules.select(F.lower(F.coalesce("pattern", F.lit(""))).alias("piece"), "rule_seq",
                         F.coalesce("code", F.lit("")).alias("code"))
    lengths = [r[0] for r in rules.select(F.length("piece")).distinct().collect()]
    names = companies.select("company").distinct()
    low = F.lower("company")
    pieces = names.where("company <> ''").select("company", F.explode(F.array(*map(F.lit, lengths))).alias("size"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(low) - F.col("size") + 1))
    pieces = pieces.select("company", F.explode(F.array_distinct(
        F.transform(starts, lambda at: F.substring(low, at, F.col("size"))))).alias("piece"))
    first = pieces.join(rules, "piece").groupBy("company").agg(F.min_by("code", "rule_seq").alias("code"))
    return names.join(first, "company", "left").select(
        "company", F.when(F.col("company") == "", F.lit(""))
        .otherwise(F.coalesce("code", F.upper(F.substring("company", 1, 4)))).alias("code"))


def _band(value: Column, cuts: list[tuple[str, Column]], other: str) -> Column:
    b = None
    for label, cond in cuts:
        b = F.when(cond, label) if b is None else b.when(cond, label)
    return b.otherwise(other)


def band_rows(df: DataFrame, metric: str, subject: Column, value: Column, kind: str) -> DataFrame:
    v = F.col("value")
    if kind == "fill":
        band = _band(v, [("green", v >= 100), ("amber", v >= 50)], "red")
    elif kind == "overall":
        band = _band(v, [("green", v >= 70), ("amber", v >= 40)], "red")
    elif kind == "bottleneck_cover":
        band = _band(v, [("red", v < 1), ("amber", v < 3)], "green")
    elif kind == "controlled_cover":
        band = _band(v, [("red", v < 1), ("orange", v < 2), ("amber", v < 3)], "green")
    else:
        band = _band(v, [("green", v > 0), ("red", v < 0)], "amber")
    no_limit = (v >= 99) if kind in ("bottleneck_cover", "controlled_cover") else F.lit(False)
    return df.select(F.lit(metric).alias("metric"), subject.cast("string").alias("subject"),
                     value.cast("double").alias("value")).select(
        "metric", "subject", "value", band.alias("band"), no_limit.alias("no_limit"))


def band_metrics(lines: DataFrame, orders_rollup: DataFrame, kpis: DataFrame,
                 bottlenecks: DataFrame, controlled: DataFrame) -> DataFrame:
    parts = [
        band_rows(lines, "line_fill", F.col("row_seq"), F.col("fill_pct"), "fill"),
        band_rows(orders_rollup, "order_fill", F.col("order_group"), F.col("fill_pct"), "fill"),
        band_rows(kpis, "overall_fill", F.lit("all"), F.col("fill_pct"), "overall"),
        band_rows(bottlenecks, "bottleneck_cover", F.col("sku_key"), F.col("coverage_months"),
                  "bottleneck_cover"),
        band_rows(controlled, "controlled_cover", F.col("sku_key"), F.col("coverage_months"),
                  "controlled_cover"),
        band_rows(controlled, "controlled_balance", F.col("sku_key"), F.col("on_hand"), "balance"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_order(bottlenecks: DataFrame, controlled: DataFrame) -> DataFrame:
    """Display positions: bottlenecks by gap descending, controlled stock by
    brand, model, description.  A global sort (range-partitioned by Spark)
    followed by a per-partition count and offset gives the positions
    without a single-partition window."""
    b = positions(bottlenecks, [F.col("gap").desc(), F.col("sku_key").asc()])
    c = positions(controlled, [F.col("brand").asc(), F.col("model").asc(),
                               F.col("description").asc(), F.col("sku_key").asc()])
    return (b.select(F.lit("bottlenecks").alias("report"), "sku_key", "pos")
            .unionByName(c.select(F.lit("controlled").alias("report"), "sku_key", "pos")))


def positions(df: DataFrame, order: list[Column]) -> DataFrame:
    """1-based global position of each row in a total order.

    The rows are range-partitioned and sorted by the order; each partition
    counts its rows, a small window over partition counts gives each
    partition's offset, and the offset plus the row's rank inside its
    partition is the position.  The sorted data is checkpointed once so the
    counts and the rows see the same partitioning."""
    sorted_df = df.orderBy(*order)
    tagged = reliable_checkpoint(sorted_df.withColumn("_part", F.spark_partition_id())
                                 .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    counts = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return tagged.join(F.broadcast(counts.select("_part", "_off", "_m0")), "_part").withColumn(
        "pos", (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("long"))


def display_positions(lines: DataFrame) -> DataFrame:
    """Place of every order line in the line list, and of every stage and
    seller in the volume charts.

    Orders follow each other by their first line (date, missing dates as
    1970, then order id and row_seq) and keep their lines together: one
    global sort by the order's first line, then by the line."""
    place = F.struct(F.coalesce("order_date", F.lit(EPOCH).cast("date")).alias("day"), "order_id", "row_seq")
    placed = lines.select("row_seq", "order_id", order_group().alias("order_group"), place.alias("place"))
    first = placed.groupBy("order_group").agg(F.min("place").alias("first"))
    ranked = positions(placed.join(first, "order_group"), [F.col("first"), F.col("place")])
    found = ranked.select(F.lit("lines").alias("report"), F.col("row_seq").cast("string").alias("item"), "pos")
    for column in ("stage", "seller"):
        totals = lines.groupBy(F.col(column).alias("item")).agg(F.sum("qty").alias("qty"))
        found = found.unionByName(positions(totals, [F.col("qty").desc(), F.col("item")])
                                  .select(F.lit(column).alias("report"), "item", "pos"))
    return found


def customer_fill_report(lines: DataFrame) -> DataFrame:
    g = lines.groupBy("customer").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("qty").alias("qty"), F.sum("fillable").alias("fillable"),
        F.sum("shortage").alias("shortage"),
        F.count_if(F.col("shortage") > 0).alias("short_lines"))
    fill = F.when(F.col("qty") > 0, round1_half_even_scaled(
        F.col("fillable") / F.col("qty") * F.lit(100.0))).otherwise(F.lit(0.0))
    return g.withColumn("fill_pct", fill)


def seller_backlog(lines: DataFrame) -> DataFrame:
    return lines.groupBy("seller", "status").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"),
        F.sum("shortage").alias("shortage"))


def description_spellings(orders: DataFrame) -> DataFrame:
    """Raw spellings per product key with their line counts and share."""
    pairs = orders.groupBy("sku_key", "description").agg(F.count(F.lit(1)).alias("lines"))
    per_key = pairs.groupBy("sku_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("lines").alias("_key_lines"))
    return pairs.join(per_key, "sku_key").select(
        "sku_key", "description", "lines", "spellings",
        (F.col("lines") / F.col("_key_lines")).alias("share"))


def coverage_alerts(controlled: DataFrame) -> DataFrame:
    """Controlled products that sell and run out within a month."""
    return controlled.where((F.col("avg_6m") > 0) & (F.col("coverage_months") < 1)).select(
        "sku_key", "description", "brand", "on_hand", "avg_6m", "peak_12m", "coverage_months",
        F.greatest(F.col("avg_6m") - F.col("on_hand"), F.lit(0.0)).alias("units_to_month"))
