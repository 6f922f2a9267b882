"""Landed spreadsheet grids: rows of cells with the header inside the data.

Only the header row reaches the driver (a bounded, single row, like a CSV
header); it turns into literal column positions in the plan, so the data
rows are handled by plain projections on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class SheetHeader:
    row_seq: int
    cells: tuple[str | None, ...]


def fetch_header(grid: DataFrame, header_row: int = 3) -> SheetHeader | None:
    """The `header_row`-th row by row_seq (1-based), or None when the grid
    has fewer rows.  Runs as a distributed top-k; only k rows come back."""
    rows = grid.select("row_seq", "cells").orderBy("row_seq").limit(header_row).collect()
    if len(rows) < header_row:
        return None
    r = rows[header_row - 1]
    return SheetHeader(int(r["row_seq"]), tuple(r["cells"] or ()))


def dedupe_names(cells) -> list[str]:
    """Trimmed names; the k-th repeat of a name (exact comparison) becomes
    name + '_' + k."""
    seen: dict[str, int] = {}
    out = []
    for cell in cells:
        name = (cell or "").strip()
        k = seen.get(name, 0)
        out.append(name if k == 0 else f"{name}_{k}")
        seen[name] = k + 1
    return out


HEADER_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("raw", T.StringType(), True),
    T.StructField("name", T.StringType(), False),
])


def dedupe_headers(spark: SparkSession, grid: DataFrame, header_row: int = 3) -> DataFrame:
    """One row per header position: the raw cell and its unique name."""
    header = fetch_header(grid, header_row)
    rows = []
    if header is not None:
        rows = [(i, raw, name) for i, (raw, name)
                in enumerate(zip(header.cells, dedupe_names(header.cells)))]
    return spark.createDataFrame(rows, HEADER_SCHEMA)


def data_rows(grid: DataFrame, header: SheetHeader) -> DataFrame:
    """Rows after the header."""
    return grid.where(F.col("row_seq") > F.lit(header.row_seq))


def promote_sheet_header(grid: DataFrame, header_row: int = 3) -> DataFrame:
    """Named cells: one row per data row and header position, value null
    where the row is shorter; cells past the header are ignored."""
    header = fetch_header(grid, header_row)
    if header is None:
        return grid.sparkSession.createDataFrame(
            [], "row_seq bigint, position int, column_name string, value string")
    names = dedupe_names(header.cells)
    cells = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"),
                 F.get(F.col("cells"), i).alias("value"))
        for i, n in enumerate(names)
    ])
    return data_rows(grid, header).select("row_seq", F.inline(cells))
