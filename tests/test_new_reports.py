"""Stock movement, shippable orders, display order, forecasts and exports
with source names, each against a plain version on the landed tables."""

import datetime as dt
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockpilot.operators import planning, reports, stock
from stockpilot.plans import core, jobs
from stockpilot.sources import exports, tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def month_of(period):
    for pattern, order in ((r"(\d{4})-(\d{1,2})", (1, 2, None)), (r"(\d{1,2})/(\d{4})", (2, 1, None)),
                           (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 2, 1))):
        if m := re.fullmatch(pattern, period, re.ASCII):
            year, month, day = (1 if i is None else int(m[i]) for i in order)
            try:
                return dt.date(year, month, day).replace(day=1)
            except ValueError:
                return None
    return None


def test_movement_follows_real_months(spark, folder):
    balances, copies = {}, defaultdict(int)
    for r in stock.exclude_material_families(core.snapshots(spark, folder)).collect():
        if month := month_of(r["period"]):
            key = (r["company"], r["sku_key"], month)
            balances[key] = max(r["on_hand"], balances.get(key, -math.inf))
            copies[key] += 1
    want, before = [], None
    for key in sorted(balances):
        if before and before[:2] == key[:2]:
            want.append((*key, before[2], balances[before], balances[key], balances[key] - balances[before], copies[key]))
        before = key
    assert sorted(map(tuple, jobs.stock_movement(spark, folder).collect())) == want


def test_periods_in_mixed_styles(spark):
    periods = ["2026-09", "2026-9", "09/2026", "9/2026", "15/09/2026", "1/9/2026", "31/02/2026", "13/2026", "2026", "", "09/26"]
    table = spark.createDataFrame([(i, p) for i, p in enumerate(periods)], "i int, period string")
    found = [r["m"] for r in table.select("i", stock.period_month().alias("m")).orderBy("i").collect()]
    assert found == [dt.date(2026, 9, 1)] * 6 + [None] * 5


def plain_allocation(lines):
    """Allocated units per row_seq, one line after the other."""
    groups = defaultdict(list)
    for r in lines:
        groups[r["stock_key"] if r["match_type"] != "none" else r["sku_key"]].append(r)
    found = {}
    for members in groups.values():
        rest = min(members, key=lambda r: r["row_seq"])["on_hand"]
        for r in sorted(members, key=lambda r: (r["order_date"] is None, r["order_date"] or dt.date.min, r["row_seq"])):
            found[r["row_seq"]] = min(rest, r["qty"])
            rest = max(rest - found[r["row_seq"]], 0)
    return found


def test_shippable_orders_equal_a_sequential_loop(spark, folder):
    matched = core.match(core.order_lines(spark, folder), core.consolidated_stock(spark, folder)).checkpoint()
    lines = matched.withColumn("order_group", reports.order_group()).collect()
    allocated, want = plain_allocation(lines), {}
    for r in lines:
        n, covered, qty, total = want.get(r["order_group"], (0, 0, 0.0, 0.0))
        got = allocated[r["row_seq"]]
        want[r["order_group"]] = (n + 1, covered + (got == r["qty"]), qty + r["qty"], total + got)
    found = planning.shippable_orders(matched, reports.order_group(), block_rows=50).collect()
    assert {r["order_group"]: tuple(r)[1:5] for r in found} == want
    assert all(r["complete"] == (r["covered_lines"] == r["lines"]) for r in found)


def test_display_positions_equal_a_plain_sort(spark, folder):
    lines = core.order_lines(spark, folder).withColumn("order_group", reports.order_group()).collect()

    def place(r):
        return (r["order_date"] or dt.date(1970, 1, 1), r["order_id"], r["row_seq"])

    first, totals = {}, {"stage": defaultdict(float), "seller": defaultdict(float)}
    for r in lines:
        first[r["order_group"]] = min(place(r), first.get(r["order_group"], place(r)))
        for name, sums in totals.items():
            sums[r[name]] += r["qty"]
    want = {("lines", str(r["row_seq"]), i) for i, r in
            enumerate(sorted(lines, key=lambda r: (first[r["order_group"]], place(r))), 1)}
    for name, sums in totals.items():
        want |= {(name, item, i) for i, item in enumerate(sorted(sums, key=lambda x: (-sums[x], x)), 1)}
    found = jobs.display_positions(spark, folder).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_forecast_beats_the_six_month_mean(spark, data_root):
    folder = str(data_root / "sf0.01")
    forecast = {(r["sku_key"], r["month"]): r["forecast"] for r in jobs.forecast_sales(spark, folder).collect()}
    mean = {r["sku_key"]: r["avg_6m"] for r in jobs.load_sales_history(spark, folder).collect()}
    assert forecast.keys() == {(k, dt.date(2026, m, 1)) for k in mean for m in (10, 11, 12)}
    assert all(math.isfinite(v) and v >= 0 for v in forecast.values())
    ours = usual = 0.0
    for r in jobs.unpivot_monthly_sales(spark, folder).where("month > '2026-09-01' AND qty <> 0").collect():
        ours += abs(forecast[r["sku_key"], r["month"]] - r["qty"])
        usual += abs(mean[r["sku_key"]] - r["qty"])
    assert ours <= 0.8 * usual


def test_forecast_ignores_later_columns(spark, tmp_path):
    """A made-up sheet whose future months and total differ."""
    header = ["Descrição", *[f"{m}./{y}" for y in (25, 26) for m in ("jan", "jun", "set", "out", "dez")], "Total"]
    found = []
    for k, later in enumerate(("0", "99999")):
        rows = [(1, []), (2, []), (3, header), (4, ["Sabonete", "10", "20", "#N/A", "40", "", "10", "20", "30", later, later, later]),
                (5, ["Gel"]), (6, ["Gel", "x"]), (7, ["  ", "5"])]
        spark.createDataFrame(rows, "row_seq long, cells array<string>").write.parquet(str(tmp_path / str(k) / "sales_grid.parquet"))
        found.append(sorted(map(tuple, jobs.forecast_sales(spark, str(tmp_path / str(k))).collect())))
    assert found[0] == found[1] and len(found[0]) == 6
    assert [f[2] for f in found[0][:3]] == [0.0, 0.0, 0.0]
    assert found[0][3][2] > found[0][4][2] > 0


def test_order_exports_are_read_by_source_names(spark):
    """Made-up exports with the same rows, other column order and case."""
    names = exports.ORDER_EXPORT_NAMES
    columns = [c for c in names if c not in ("project", "note")]
    cells = {c: "" for c in columns} | {"description": "Gel Açaí", "qty": "12", "order_id": "7", "on_hand": "#N/A", "on_hand_1": "5"}
    lines = []
    for file, order, case in (("a.csv", columns, str), ("b.csv", columns[::-1], str.upper)):
        lines += [(file, 1, ",".join([*(f" {case(names[c])} " for c in order), "Outra"])),
                  (file, 2, ",".join([*(cells[c] for c in order), "x"]))]
    found = exports.load_order_exports(spark.createDataFrame(lines, "file string, line_no long, line string")).collect()
    first, second = (tuple(r)[1:] for r in sorted(found, key=lambda r: r["row_seq"]))
    assert first == second and (found[0]["sku_key"], found[0]["qty"], found[0]["line_on_hand"]) == ("gel acai", 12.0, 5.0)


def test_stock_exports_in_other_layouts_give_the_same_stock(spark, folder):
    raw, names = tables.read_stock_snapshots(spark, folder), exports.STOCK_EXPORT_NAMES
    first = raw.where("row_seq % 3 = 0").select("row_seq", *[F.col(c).alias(f" {n} ") for c, n in names.items()], F.lit("x").alias("Outra"))
    second = raw.where("row_seq % 3 <> 0").select(*[F.col(c).alias(n.lower()) for c, n in reversed(names.items())], "row_seq")
    found = exports.load_stock_exports([first, second])
    assert sorted(map(str, found.collect())) == sorted(map(str, core.consolidated_stock(spark, folder).collect()))
    assert {r["unit_cost"] for r in exports.load_stock_exports([first.drop(" CMC ")]).collect()} <= {0.0}
