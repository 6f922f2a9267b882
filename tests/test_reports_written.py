"""Company codes from many rules, month headers, JSON records and tables
that jobs write.  All rows are made up for the tests."""

import datetime as dt
import json

import pytest

from stockpilot.operators import matching, reports
from stockpilot.plans import jobs
from stockpilot.sinks import write_json_records


def test_first_of_very_many_rules_gives_the_code(spark):
    rules = [(i, f"nobody{i}", "NO") for i in range(10_500)]
    rules += [(20_000, "ORT", "A"), (20_001, "north", "B"), (20_002, None, "Z")]
    rules = spark.createDataFrame(rules, "rule_seq long, pattern string, code string")
    names = spark.createDataFrame([("North & Co",), ("north & co",), ("Südhaus",), ("",)], "company string")
    found = dict(map(tuple, reports.tag_companies(names, rules).collect()))
    assert found == {"North & Co": "A", "north & co": "A", "Südhaus": "Z", "": ""}
    without_empty = rules.where("pattern IS NOT NULL")
    assert dict(map(tuple, reports.tag_companies(names, without_empty).collect()))["Südhaus"] == "SÜDH"


def test_every_written_line_is_json(spark, tmp_path):
    texts = ["plain", 'a "quoted" one', "line and\u0085breaks", "ação", "tab\tand\nnew line", None]
    rows = spark.createDataFrame([(t, 2.0) for t in texts], "t string, v double")
    assert write_json_records(rows, str(tmp_path / "out")) == len(texts)
    lines = [r[0] for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert sorted(map(str, (json.loads(line)["t"] for line in lines))) == sorted(map(str, texts))


def test_blank_keys_match_nothing(spark):
    orders = spark.createDataFrame([(1, ""), (2, "soap")], "row_seq long, sku_key string")
    stock = spark.createDataFrame([("",), ("soap",)], "sku_key string")
    found = {r["row_seq"]: r["matched"] for r in matching.exact_match_flags(orders, stock).collect()}
    assert found == {1: False, 2: True}


@pytest.mark.parametrize("job", ["load_order_lines", "load_stock", "load_sales_history", "csv_rejected_lines",
                                 "controlled_stock_coverage"])
def test_jobs_write_what_they_return(spark, data_root, tmp_path, job):
    spark.conf.set("spark.stockpilot.output.dir", str(tmp_path))
    try:
        folder = str(data_root / "sf0.001")
        first = sorted(map(str, getattr(jobs, job)(spark, folder).collect()))
        again = sorted(map(str, getattr(jobs, job)(spark, folder).collect()))
        path = next((tmp_path / job).iterdir())
        stored = spark.read.parquet(str(path))
        assert first == again == sorted(map(str, stored.collect()))
    finally:
        spark.conf.unset("spark.stockpilot.output.dir")
