"""Production plan, transfers, changes between exports and unreadable cells,
each against plain Python on the landed tables."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from stockpilot.operators import orders, stock, supply
from stockpilot.plans import core, jobs
from stockpilot.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def planned(spark, folder, tmp_path_factory):
    """Matched lines and stock, written once."""
    place = tmp_path_factory.mktemp("planned")
    held = core.consolidated_stock(spark, folder)
    held.write.parquet(str(place / "stock"))
    held = spark.read.parquet(str(place / "stock"))
    core.match(core.order_lines(spark, folder), held).write.parquet(str(place / "lines"))
    return spark.read.parquet(str(place / "lines")), held


def test_production_plan_uses_every_unit_once(planned):
    matched, held = planned
    has = {r["sku_key"]: r for r in held.collect() if r["sku_key"]}
    demand = defaultdict(float, dict.fromkeys(has, 0.0))
    for r in sorted(matched.collect(), key=lambda r: r["row_seq"]):
        if product := r["stock_key"] or r["sku_key"]:
            demand[product] += r["qty"]
            has.setdefault(product, r)
    found = {r["product"]: r for r in supply.production_plan(matched, held).collect()}
    assert found.keys() == demand.keys()
    for product, row in found.items():
        left = need = max(demand[product] + has[product]["min_stock"] - has[product]["on_hand"], 0)
        want = []
        for source in ("painted", "bottles", "inbound"):
            want.append(min(left, max(has[product][source], 0)))
            left -= want[-1]
        assert tuple(row)[1:] == pytest.approx((demand[product], has[product]["on_hand"], need, *want, left))


def in_turn(missing, spare):
    """Takers by name take from givers by name."""
    moved, spare = {}, dict(spare)
    for taker, units in sorted(missing.items()):
        for giver in sorted(spare):
            part = min(units, spare[giver])
            units, spare[giver] = units - part, spare[giver] - part
            if part >= 0.001:
                moved[giver, taker] = part
    return moved


def test_transfers_serve_own_orders_first(spark, folder, planned):
    matched, _ = planned
    latest = stock.latest_stock_snapshot(stock.exclude_material_families(core.snapshots(spark, folder)))
    gap = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for r in matched.where("stock_key IS NOT NULL AND company <> ''").collect():
        gap[r["stock_key"]][r["company"]][0] += r["qty"]
    for r in latest.where("company <> ''").collect():
        gap[r["sku_key"]][r["company"]][1] += r["on_hand"]
    want = {}
    for key, companies in gap.items():
        more = {c: max(wanted, 0) - max(held, 0) for c, (wanted, held) in companies.items()}
        moved = in_turn({c: x for c, x in more.items() if x > 0}, {c: -x for c, x in more.items() if x < 0})
        want |= {(key, *pair): units for pair, units in moved.items()}
    found = {tuple(r)[:3]: r["units"] for r in supply.company_transfers(matched, latest).collect()}
    assert found == pytest.approx(want)
    assert found or folder.endswith("odd")


def test_transfers_between_several_companies(spark):
    lines = spark.createDataFrame([("soap", "A", 10.0), ("soap", "B", 5.0), ("soap", "B", 4.0), ("soap", "", 99.0),
                                   ("soap", "C", -3.0), (None, "A", 7.0)], "stock_key string, company string, qty double")
    latest = spark.createDataFrame([("soap", "A", 2.0), ("soap", "C", 6.0), ("soap", "D", 8.0), ("soap", "B", -5.0),
                                    ("wax", "A", 3.0)], "sku_key string, company string, on_hand double")
    assert sorted(map(tuple, supply.company_transfers(lines, latest).collect())) == [
        ("soap", "C", "A", 6.0), ("soap", "D", "A", 2.0), ("soap", "D", "B", 6.0)]


def test_order_changes_between_two_exports(spark):
    kind = "order_id string, sku_key string, qty double"
    before = spark.createDataFrame([("1", "a", 2.0), ("1", "a", 3.0), ("1", "b", 1.0), ("2", "", 4.0), ("3", "c", 0.1)], kind)
    after = spark.createDataFrame([("1", "a", 5.0), ("1", "b", 2.0), ("", "a", 1.0), ("3", "c", 0.1000001)], kind)
    found = sorted(map(tuple, orders.order_changes(before, after).collect()))
    assert found == [("", "a", "new", None, 1.0), ("1", "b", "more", 1.0, 2.0), ("2", "", "gone", 4.0, None)]
    turned = {"new": "gone", "gone": "new", "more": "less", "less": "more"}
    assert sorted(map(tuple, orders.order_changes(after, before).collect())) == [
        (o, k, turned[c], new, old) for o, k, c, old, new in found]
    assert not orders.order_changes(after, after).collect()


def test_status_changes_compare_with_earlier_stock(spark, folder):
    raw, lines = tables.read_stock_snapshots(spark, folder), core.order_lines(spark, folder)
    earlier = stock.load_stock(stock.before_month(raw, dt.date(2026, 9, 15)))
    before, after = ({r["row_seq"]: (r["status"], r["shortage"]) for r in core.classified_lines(lines, s).collect()}
                     for s in (earlier, stock.load_stock(raw)))
    want = [(i, before[i][0], after[i][0], before[i][1], after[i][1]) for i in sorted(after) if before[i][0] != after[i][0]]
    assert sorted(map(tuple, jobs.status_changes(spark, folder).collect())) == want


def reads_as_number(text, amount):
    text = text.strip()
    text = re.sub(r"R\$| ", "", text) if amount else text.rstrip(".")
    return bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text.replace(".", "").replace(",", ".")))


def reads_as_date(text):
    for pattern, order in ((r"(\d{1,2})[/](\d{1,2})/(\d{4})", (3, 2, 1)), (r"(\d{4})-(\d{1,2})-(\d{1,2})", (1, 2, 3)),
                           (r"(\d{1,2})-(\d{1,2})-(\d{4})", (3, 2, 1))):
        if m := re.fullmatch(pattern, text.strip(), re.ASCII):
            try:
                return bool(dt.date(*(int(m[i]) for i in order)))
            except ValueError:
                return False
    return False
