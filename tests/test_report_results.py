"""Rows of the drill-down reports, worked out again in plain Python from the
classified lines of the landed tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockpilot.operators import matching, orders, planning, reports, stock
from stockpilot.plans import core, jobs
from stockpilot.session import written
from stockpilot.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def lines(spark, folder):
    return written(core.classified_lines(core.order_lines(spark, folder), core.consolidated_stock(spark, folder)), "test-lines")


@pytest.fixture(scope="module")
def rows(lines):
    return lines.collect()


@pytest.fixture(scope="module")
def controlled(spark, folder):
    return written(core.controlled_stock(core.snapshots(spark, folder), core.sales_stats(spark, folder)), "test-stock")


def summed(rows, key, value):
    out = defaultdict(float)
    for r in rows:
        out[r[key]] += r[value]
    return out


def as_set(df, *columns):
    found = [tuple(r[c] for c in columns) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def ranked(sums, k):
    return {(i, key, sums[key]) for i, key in enumerate(sorted(sums, key=lambda x: (-sums[x], x))[:k], 1)}


def test_volumes_and_counts(lines, rows):
    want = {(d, key, qty, sum(r[d] == key for r in rows)) for d in ("stage", "company", "seller")
            for key, qty in summed(rows, d, "qty").items()}
    assert as_set(reports.volume_by_dimension(lines), "dimension", "value", "qty", "lines") == want
    company = rows[0]["company"]
    plan = planning.action_plan(lines)
    for name, members in (("", rows), (company, [r for r in rows if r["company"] == company])):
        want = Counter(planning.STATUS_BUCKETS[r["status"]] for r in members)
        assert as_set(reports.action_plan_counts(plan, name), "bucket", "lines") == set(want.items())


def test_top_lists(lines, rows):
    short = [r for r in rows if r["shortage"] > 0]
    assert as_set(reports.top_short_products(lines), "rank", "description", "shortage") == ranked(summed(short, "description", "shortage"), 5)
    assert as_set(reports.top_short_customers(lines), "rank", "customer", "shortage") == ranked(summed(short, "customer", "shortage"), 5)
    assert as_set(reports.top_customers_by_volume(lines), "rank", "customer", "qty") == ranked(summed(rows, "customer", "qty"), 10)


def test_run_summary_and_unmatched_products(lines, rows):
    found = reports.run_summary(lines).first().asDict()
    none = [r for r in rows if r["match_type"] == "none"]
    assert found == {
        "total_lines": len(rows), "skus": len({r["sku_key"] for r in rows}), "matched_lines": len(rows) - len(none),
        "fuzzy_lines": sum(r["match_type"] == "fuzzy" for r in rows), "unmatched_lines": len(none),
        "unmatched_descriptions": len({r["description"] for r in none}), "contested_lines": sum(r["contested"] for r in rows)}
    assert as_set(matching.unmatched_products(lines), "description", "lines") == set(Counter(r["description"] for r in none).items())


def test_customers_sellers_and_spellings(lines, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["customer"]].append(r)
    want = {(c, len(m), len({r["order_id"] for r in m}), sum(r["qty"] for r in m), sum(r["fillable"] for r in m),
             sum(r["shortage"] for r in m), sum(r["shortage"] > 0 for r in m)) for c, m in groups.items()}
    assert as_set(reports.customer_fill_report(lines), "customer", "lines", "orders", "qty", "fillable", "shortage", "short_lines") == want
    backlog = Counter((r["seller"], r["status"]) for r in rows)
    assert as_set(reports.seller_backlog(lines), "seller", "status", "lines") == {(*k, n) for k, n in backlog.items()}
    spelt = Counter((r["sku_key"], r["description"]) for r in rows)
    per_key = Counter(key for key, _ in spelt)
    assert as_set(reports.description_spellings(lines), "sku_key", "description", "lines", "spellings") == {
        (*k, n, per_key[k[0]]) for k, n in spelt.items()}


def test_searches(lines, rows, controlled):
    def hits(members, fields, text, **exact):
        return [r for r in members if text.lower() in " ".join(r[f] or "" for f in fields).lower()
                and all(str(r[k]) == v for k, v in exact.items())]

    company = Counter(r["company"] for r in rows if r["company"]).most_common(1)[0][0]
    found = reports.search_order_lines(lines, "ARGAN", status="A", company=company, priority="1")
    want = hits(rows, ["order_id", "customer", "description", "seller"], "argan", status="A", company=company, priority="1")
    assert want and as_set(found, "row_seq") == {(r["row_seq"],) for r in want}
    allocation, bottlenecks = planning.allocation_report(lines), planning.diagnose_bottlenecks(lines)
    for search, table, fields, key, text in (
            (reports.search_allocation, allocation, ["description", "customer", "order_id"], "row_seq", "Gel"),
            (reports.search_bottlenecks, bottlenecks, ["description", "brand", "state"], "sku_key", "BUY")):
        members = table.collect()
        assert as_set(search(table, text), key) == {(r[key],) for r in hits(members, fields, text)}
        assert as_set(search(table, text, company), key) == {(r[key],) for r in hits(members, fields, text, company=company)}
    assert as_set(reports.search_controlled_stock(controlled, "a"), "sku_key") == {
        (r["sku_key"],) for r in hits(controlled.collect(), ["description", "brand", "model"], "a")}


def test_rollups(lines, controlled):
    allocation, bottlenecks = planning.allocation_report(lines), planning.diagnose_bottlenecks(lines)
    groups = defaultdict(list)
    for r in sorted(allocation.collect(), key=lambda r: (r["sku_key"], r["queue_pos"])):
        groups[r["description"] or reports.NO_PRODUCT_LABEL].append(r)
    want = {(name, m[0]["available"], sum(r["qty"] for r in m), len(m), m[0]["company"], sum(r["qty"] for r in m) > m[0]["available"])
            for name, m in groups.items()}
    assert as_set(reports.allocation_rollup(allocation), "product_group", "available", "demand", "lines", "company", "over_demand") == want
    products = bottlenecks.collect()
    assert as_set(reports.bottleneck_rollup(bottlenecks), "state", "products", "total_gap") == {
        (s, sum(r["state"] == s for r in products), gap) for s, gap in summed(products, "state", "gap").items()}
    brands = defaultdict(list)
    for r in controlled.collect():
        brands[r["brand"] or reports.NO_BRAND_LABEL].append(r)
    assert as_set(reports.brand_rollup(controlled), "brand_label", "products", "on_hand", "future_stock") == {
        (b, len(m), sum(r["on_hand"] for r in m), sum(r["future_stock"] for r in m)) for b, m in brands.items()}
    assert as_set(reports.coverage_alerts(controlled), "sku_key") == {
        (r["sku_key"],) for r in controlled.collect() if r["avg_6m"] > 0 and r["coverage_months"] < 1}


def test_line_numbers_and_filter_choices(lines, rows):
    members = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["order_date"] or dt.date(1970, 1, 1), r["row_seq"])):
        members[r["order_id"]].append(r["row_seq"])
    allocation = planning.allocation_report(lines)
    products = defaultdict(list)
    for r in sorted(allocation.collect(), key=lambda r: (r["sku_key"], r["queue_pos"])):
        products[r["description"]].append(r["row_seq"])
    place = {seq: i for m in products.values() for i, seq in enumerate(m, 1)}
    assert as_set(reports.number_order_lines(lines, allocation, block_rows=100), "row_seq", "line_pos", "alloc_pos") == {
        (seq, i, place.get(seq)) for m in members.values() for i, seq in enumerate(m, 1)}
    sellers = list(dict.fromkeys(r["seller"] for r in sorted(rows, key=lambda r: r["row_seq"]) if r["seller"]))
    companies = sorted({r["company"] for r in rows if r["company"]})
    assert as_set(reports.facet_values(lines), "facet", "value", "pos") == {
        (name, v, i) for name, values in (("company", companies), ("seller", sellers)) for i, v in enumerate(values, 1)}


def test_columns_months_and_company_positions(spark, folder):
    raw = tables.read_order_lines(spark, folder).withColumn("project", F.lit(None).cast("string")).withColumn("note", F.lit(""))
    cells = raw.collect()
    found = {r[0]: tuple(r)[1:] for r in orders.column_profile(raw).collect()}
    for name, (filled, kept) in found.items():
        assert (filled, kept) == (sum(r[name] is not None for r in cells), any(r[name] is not None for r in cells))
    assert not found["project"][1] and found["note"][1]
    months = defaultdict(list)
    for r in jobs.unpivot_monthly_sales(spark, folder).where("month <= '2026-09-01'").collect():
        months[r["row_seq"]].append((r["month"], r["col_idx"], r["qty"]))
    want = {(seq, col, month, qty, i) for seq, m in months.items() for i, (month, col, qty) in enumerate(sorted(m, reverse=True)[:12], 1)}
    assert as_set(jobs.trailing_months(spark, folder), "row_seq", "col_idx", "month", "qty", "rank") == want
    latest = stock.latest_stock_snapshot(stock.exclude_material_families(core.snapshots(spark, folder)))
    held = defaultdict(list)
    for r in latest.collect():
        held[r["company"]].append(r["on_hand"])
    assert as_set(stock.company_stock_position(latest), "company", "products", "on_hand", "stocked_out", "negative") == {
        (c, len(m), sum(m), sum(x <= 0 for x in m), sum(x < 0 for x in m)) for c, m in held.items()}
