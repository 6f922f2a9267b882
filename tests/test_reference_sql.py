"""Jobs whose result plain SQL can state are compared with DuckDB running
that SQL over the same landed tables: the regular tables and the odd copy
with nulls, blanks and repeated rows."""

import math

import duckdb
import pytest

from stockpilot.operators import reports, stock
from stockpilot.plans import jobs

CASES = {
    "distinct_stock_rows": (jobs.distinct_stock_rows, stock.DISTINCT_STOCK_ROWS_SQL),
    "exclude_material_families": (jobs.exclude_material_families,
                                  stock.FINISHED_GOODS_ROWS_SQL),
    "filter_controlled_goods": (jobs.filter_controlled_goods, stock.CONTROLLED_GOODS_ROWS_SQL),
    "tag_companies": (jobs.tag_companies, reports.COMPANY_CODES_SQL),
}

TABLES = ("order_lines", "stock_snapshots", "company_tags")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def _duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    folder = str(data_root / scale)
    got = sorted(tuple(_norm(v) for v in r) for r in job(spark, folder).collect())
    want = _duckdb_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want
