"""Sales forecasts that follow the seasons.

A month of a product sells its usual level times the weight of that month
of the year.  The weights are learnt from all products together, since two
years of one product are too few and too noisy to tell a season from chance;
the level is each product's own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpilot.functions.numbers import amount
from stockpilot.functions.text import product_key
from stockpilot.operators.sales import MonthColumn, product_rows, sales_layout, trailing_columns

FORECAST_SCHEMA = "sku_key string, month date, forecast double"


def next_months(as_of: dt.date, count: int) -> list[dt.date]:
    first = as_of.year * 12 + as_of.month
    return [dt.date((first + i) // 12, (first + i) % 12 + 1, 1) for i in range(count)]


def _sold(column: MonthColumn) -> Column:
    """Units sold; null for cells without a number, which say nothing."""
    cell = F.get(F.col("cells"), column.col_idx)
    return F.when(cell.rlike("[0-9]"), amount(cell))


def month_weights(history: DataFrame, columns: list[MonthColumn]) -> dict[int, float]:
    """Weight of each month of the year, 1 on average.  The columns of a
    month count alike; months without sales data weigh 1."""
    means = history.agg(*[F.avg(F.col("sold")[i]).alias(str(i)) for i in range(len(columns))]).first()
    by_month: dict[int, list[float]] = {}
    for i, column in enumerate(columns):
        if means[i] is not None:
            by_month.setdefault(column.month.month, []).append(means[i])
    usual = {month: sum(found) / len(found) for month, found in by_month.items()}
    level = sum(usual.values()) / max(1, len(usual))
    return {month: max(usual[month] / level, 0.0) if month in usual and level > 0 else 1.0 for month in range(1, 13)}


def forecast_sales(grid: DataFrame, as_of: dt.date, ahead: int = 3, years: int = 2, header_row: int = 3) -> DataFrame:
    """Expected units sold per product in the `ahead` months after `as_of`.

    Only month columns of the last `years` years up to `as_of` are used.  Of
    several rows of a product the last counts.  Products without any readable
    cell get 0."""
    layout = sales_layout(grid, header_row)
    oldest = dt.date(as_of.year - years, as_of.month, 1)
    columns = [c for c in trailing_columns(layout, as_of) if c.month > oldest] if layout else []
    if layout is None:
        return grid.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    history = (product_rows(grid, layout)
               .select("row_seq", product_key("_desc").alias("sku_key"),
                       F.array(*map(_sold, columns)).cast("array<double>").alias("sold"))
               .groupBy("sku_key").agg(F.max_by("sold", "row_seq").alias("sold")))
    weights = month_weights(history, columns) if columns else dict.fromkeys(range(1, 13), 1.0)
    expected = F.array(*[F.lit(weights[c.month.month]) for c in columns]).cast("array<double>")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))

    known = F.zip_with("sold", expected, lambda sold, weight: F.when(sold.isNotNull(), weight))
    level = F.greatest(F.coalesce(F.try_divide(total(F.col("sold")), total(known)), F.lit(0.0)), F.lit(0.0))
    months = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(weights[m.month]).alias("weight"))
                       for m in next_months(as_of, ahead)])
    return (history.select("sku_key", level.alias("level"), F.inline(months))
            .select("sku_key", "month", (F.col("level") * F.col("weight")).alias("forecast")))
