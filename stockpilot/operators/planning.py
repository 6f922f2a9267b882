"""Planning rules: contention, line status, FIFO allocation, bottlenecks,
action lists and controlled-stock coverage.

Per-product figures (total demand, number of orders, the first line) are
aggregated once per key with map-side partial aggregation and joined back,
instead of windows partitioned by product: one product may hold a large
share of the lines, and a window would put all of them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpilot.functions.numbers import (
    round1_exact,
    round1_half_even_scaled,
    round_half_even_int,
    safe_ratio,
    trunc_long,
)
from stockpilot.operators.sequencing import DEFAULT_BLOCK_ROWS, blocked_running_scan

# Line status: code, priority and the action shown on the floor.
STATUS_RULES = {
    "A": (1, "pick now"),
    "B": (2, "pick part"),
    "D": (4, "fill"),
    "E": (4, "paint"),
    "F": (5, "buy"),
    "G": (3, "ask sales"),
}

# Work list of each status in the action plan.
STATUS_BUCKETS = {"A": "pick_now", "B": "pick_part", "D": "fill", "E": "paint", "F": "buy",
                  "G": "ask_sales"}

# Bottleneck states in display order.
BOTTLENECK_STATES = ("buy", "fill", "paint", "inbound", "check", "ok")

NO_SALES_COVERAGE = 99.0


def key_demand(lines: DataFrame, key: str = "sku_key") -> DataFrame:
    """Per key: total demand and whether more than one order id asks for it
    ('' is an id).  Partial aggregation keeps hot keys cheap."""
    return lines.groupBy(key).agg(
        F.sum("qty").alias("sku_demand"),
        (F.min("order_id") != F.max("order_id")).alias("_multi_order"),
    )


def flag_contention(matched: DataFrame, key: str = "sku_key") -> DataFrame:
    """Adds sku_demand and contested: demand over the line's own stock, and
    at least two distinct orders for the key."""
    stats = key_demand(matched, key)
    out = matched.join(stats, key, "left")
    contested = (F.col("sku_demand") > F.col("on_hand")) & F.col("_multi_order")
    return out.withColumn("contested", contested).drop("_multi_order")


def contention_detail(matched: DataFrame) -> DataFrame:
    """Per line: sku_demand, the number of distinct order ids of its key, and
    the contested flag."""
    stats = matched.groupBy("sku_key").agg(
        F.sum("qty").alias("sku_demand"), F.count_distinct("order_id").alias("order_count"))
    out = matched.select("row_seq", "sku_key", "on_hand").join(stats, "sku_key", "left")
    return out.select(
        "row_seq", "sku_key", "sku_demand", "order_count",
        ((F.col("sku_demand") > F.col("on_hand")) & (F.col("order_count") > 1)).alias("contested"))


def _status(qty: Column, on_hand: Column, painted: Column, bottles: Column,
            contested: Column) -> Column:
    s = F.greatest(on_hand, F.lit(0.0))
    short = F.greatest(qty - s, F.lit(0.0))
    return (F.when(s >= qty, "A")
            .when((s > 0) & contested, "G")
            .when(s > 0, "B")
            .when(painted >= short, "D")
            .when(bottles >= short, "E")
            .when(contested, "G")
            .otherwise("F"))


def _lookup(mapping: dict, c: Column, idx: int | None = None) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v if idx is None else v[idx])]
    return F.element_at(F.create_map(*pairs), c)


def classify(flagged: DataFrame) -> DataFrame:
    """Status A-G, priority, action, fillable, shortage and fill % per line,
    each line judged against the whole stock of its product."""
    s = F.greatest(F.col("on_hand"), F.lit(0.0))
    fillable = round_half_even_int(F.least(s, F.col("qty")))
    shortage = round_half_even_int(F.greatest(F.col("qty") - s, F.lit(0.0)))
    status = _status(F.col("qty"), F.col("on_hand"), F.col("painted"), F.col("bottles"),
                     F.col("contested"))
    return (flagged.withColumn("status", status)
            .withColumn("priority", _lookup(STATUS_RULES, F.col("status"), 0).cast("int"))
            .withColumn("action", _lookup(STATUS_RULES, F.col("status"), 1))
            .withColumn("fillable", fillable)
            .withColumn("shortage", shortage)
            .withColumn("fill_pct", round1_half_even_scaled(
                F.col("fillable") / F.col("qty") * F.lit(100.0))))


def queue_blocks(day: Column, seq: Column, block_rows: int) -> list[Column]:
    """Block columns of the allocation queue: the order day (missing dates
    last) and a bounded slice of row_seq within the day."""
    return [F.coalesce(F.unix_date(day), F.lit(2**31 - 1)).alias("_qday"),
            F.floor(seq / F.lit(block_rows)).alias("_qslice")]


def allocate_fifo(lines: DataFrame, group_key: str = "sku_key",
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """FIFO allocation of each contested group's stock to its contested
    lines: oldest order date first (missing dates last), then row_seq.

    S = on_hand of the group's contested line with the smallest row_seq.
    The loop `allocated = min(rest, qty); rest = max(rest - allocated, 0)`
    has the closed form rest = max(S, M) - (C - qty), with C the running
    demand and M the highest running demand before the line; that holds
    for negative stock and quantities too, so a prefix scan computes it."""
    contested = lines.where(F.col("contested"))
    avail = contested.groupBy(group_key).agg(F.min_by("on_hand", "row_seq").alias("_S"))
    queued = contested.select("*", *queue_blocks(F.col("order_date"), F.col("row_seq"), block_rows))
    scanned = blocked_running_scan(queued, [group_key], ["_qday", "_qslice"], "row_seq", "qty")
    out = scanned.join(avail, group_key)
    rest = F.greatest(F.col("_S"), F.col("prev_max")) - (F.col("run_sum") - F.col("qty"))
    allocated = F.least(rest, F.col("qty"))
    return (out.withColumn("_alloc", allocated)
            .withColumn("queue_pos", F.col("pos").cast("int"))
            .withColumn("_fill", F.when(F.col("qty") > 0, round1_half_even_scaled(
                F.col("_alloc") / F.col("qty") * F.lit(100.0))).otherwise(F.lit(0.0)))
            .select("*",
                    trunc_long(F.col("qty")).alias("qty_units"),
                    trunc_long(F.col("_S")).alias("available"),
                    trunc_long(F.col("_alloc")).alias("allocated"),
                    trunc_long(F.greatest(F.col("qty") - F.col("_alloc"), F.lit(0.0))).alias("short_units"),
                    F.col("_fill").alias("alloc_fill_pct"),
                    (F.col("_alloc") < F.col("qty")).alias("risk")))


# What other teams get of a classified line.
CLASSIFIED_COLUMNS = (
    "row_seq", "sku_key", "order_id", "customer", "qty", "on_hand", "sku_demand", "contested",
    "status", "priority", "action", "fillable", "shortage", "fill_pct")


def allocation_report(lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Allocation rows of contested lines, quantities truncated to units."""
    a = allocate_fifo(lines, "sku_key", block_rows)
    return a.select(
        "row_seq", "sku_key", "queue_pos", "description", "company", "order_id", "customer",
        "seller", "order_date_text", F.col("qty_units").alias("qty"), "available", "allocated",
        F.col("short_units").alias("shortage"), F.col("alloc_fill_pct").alias("fill_pct"), "risk")


def _by_stock_key(matched: DataFrame) -> DataFrame:
    """Lines with the group that shares stock: the stock product for matched
    lines, else the line's own key."""
    return matched.withColumn(
        "group_key", F.when(F.col("match_type").isin("exact", "fuzzy"), F.col("stock_key"))
        .otherwise(F.col("sku_key")))


def shippable_orders(matched: DataFrame, order_group: Column, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per order, whether all of it can leave when every unit of stock is
    promised once, oldest line first.  All lines queue, contested or not; an
    order that stays incomplete keeps what its lines were allocated."""
    queued = _by_stock_key(matched).withColumn("contested", F.lit(True))
    lines = allocate_fifo(queued, "group_key", block_rows).withColumn("order_group", order_group)
    covered = F.col("_alloc") == F.col("qty")
    return lines.groupBy("order_group").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(covered).alias("covered_lines"), F.sum("qty").alias("qty"),
        F.sum("_alloc").alias("allocated"), F.every(covered).alias("complete"))


def allocate_by_stock_key(matched: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """FIFO allocation where every spelling matched to one stock product
    shares that product's stock (group = stock_key, else the line's key)."""
    flagged = flag_contention(_by_stock_key(matched), "group_key")
    a = allocate_fifo(flagged, "group_key", block_rows)
    return a.select("row_seq", "group_key", "queue_pos", F.col("qty_units").alias("qty"),
                    "available", "allocated", F.col("short_units").alias("shortage"),
                    F.col("alloc_fill_pct").alias("fill_pct"), "risk")


def sku_demand_summary(lines: DataFrame) -> DataFrame:
    """Per key: lines, demand, distinct orders and customers ('' counts),
    and the first line's description, company and stock figures."""
    first = F.min_by(F.struct("description", "company", "brand", "model", "on_hand",
                              "future_stock", "sales", "painted", "bottles", "inbound"),
                     F.col("row_seq"))
    return lines.groupBy("sku_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").alias("demand"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("customer").alias("n_customers"),
        first.alias("_f"),
    ).select("sku_key", "lines", "demand", "n_orders", "n_customers", "_f.*")


def diagnose_bottlenecks(lines: DataFrame) -> DataFrame:
    """Per ordered product: demand against stock, gap, coverage in months
    and the nearest production step or purchase that closes the gap."""
    s = sku_demand_summary(lines)
    net = F.col("on_hand") - F.col("demand")
    gap = F.greatest(-F.col("net_stock"), F.lit(0.0))
    monthly = round1_half_even_scaled(F.col("sales") / F.lit(12.0))
    coverage = F.when(F.col("monthly_avg") > 0,
                      round1_exact(safe_ratio(F.col("on_hand"), F.col("monthly_avg")))
                      ).otherwise(F.lit(NO_SALES_COVERAGE))
    units = trunc_long(F.col("gap")).cast("string")
    state = (F.when(F.col("gap") == 0, "ok")
             .when(F.col("painted") >= F.col("gap"), "fill")
             .when(F.col("bottles") >= F.col("gap"), "paint")
             .when(F.col("inbound") > 0, "inbound")
             .when(F.col("net_stock") < 0, "buy")
             .otherwise("check"))
    action = (F.when(F.col("state") == "ok", F.lit("pick and ship"))
              .when(F.col("state") == "fill", F.concat(F.lit("fill "), units, F.lit(" units")))
              .when(F.col("state") == "paint", F.concat(F.lit("paint "), units, F.lit(" bottles")))
              .when(F.col("state") == "inbound", F.lit("track arrival and reserve"))
              .when(F.col("state") == "buy", F.concat(F.lit("buy "), units, F.lit(" units")))
              .otherwise(F.lit("check the data")))
    return (s.withColumn("net_stock", net).withColumn("gap", gap)
            .withColumn("monthly_avg", monthly).withColumn("coverage_months", coverage)
            .withColumn("state", state).withColumn("action", action)
            .select("sku_key", "description", "company", "brand", "model", "demand", "on_hand",
                    "future_stock", "sales", "painted", "bottles", "inbound", "n_orders",
                    "n_customers", "net_stock", "gap", "monthly_avg", "coverage_months",
                    "state", "action"))


ACTION_PLAN_COLUMNS = ("bucket", "row_seq", "order_id", "company", "customer", "description",
                       "qty", "seller", "stage", "fillable", "shortage", "painted", "bottles",
                       "sku_demand")


def action_plan(lines: DataFrame) -> DataFrame:
    """One row per classified line in its work list; extra columns only
    where that list uses them, null elsewhere."""
    b = F.col("bucket")

    def only(c: str, buckets: tuple[str, ...]) -> Column:
        return F.when(b.isin(*buckets), F.col(c)).alias(c)

    return lines.withColumn("bucket", _lookup(STATUS_BUCKETS, F.col("status"))).select(
        "bucket", "row_seq", "order_id", "company", "customer", "description", "qty",
        only("seller", ("pick_now", "pick_part", "ask_sales")),
        only("stage", ("pick_now",)),
        only("fillable", ("pick_part",)),
        only("shortage", ("pick_part", "fill", "paint", "buy", "ask_sales")),
        only("painted", ("fill",)),
        only("bottles", ("paint",)),
        only("sku_demand", ("ask_sales",)),
    )


CONTROLLED_COLUMNS = ("sku_key", "brand", "model", "description", "on_hand", "future_stock",
                      "outbound", "inbound", "painted", "bottles", "avg_6m", "peak_12m",
                      "coverage_months", "has_sales")


def controlled_coverage(controlled_stock: DataFrame) -> DataFrame:
    """Months of stock at the six-month sales rate (99 without sales)."""
    cov = F.when(F.col("avg_6m") > 0,
                 round1_exact(safe_ratio(F.col("on_hand"), F.col("avg_6m")))
                 ).otherwise(F.lit(NO_SALES_COVERAGE))
    return controlled_stock.withColumn("coverage_months", cov).select(*CONTROLLED_COLUMNS)


def status_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines whose status differs between two classifications of the same
    order lines."""
    earlier = before.select("row_seq", F.col("status").alias("status_before"), F.col("shortage").alias("shortage_before"))
    return (after.join(earlier, "row_seq").where("status <> status_before")
            .select("row_seq", "status_before", "status", "shortage_before", "shortage"))
