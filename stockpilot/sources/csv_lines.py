"""Order exports landed as raw CSV text lines: (file, line_no, line).

Each file carries its own header on line 1, with its own column order,
case and repeats.  The header rows become a small per-file column map that
is broadcast (after a size check) to the lines, so lines are never
shuffled by file: one file may hold a large share of all lines.

Fields are split with a regular expression that honours double-quote
quoting (`"a,b"` is one field, `""` inside quotes is a quote).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockpilot.operators.orders import clean_order_columns
from stockpilot.operators.sequencing import DEFAULT_BLOCK_ROWS, blocked_running_scan
from stockpilot.functions.text import trim_ws
from stockpilot.sources.tables import ORDER_TEXT_COLUMNS

# One CSV field after its separating comma: a quoted field (doubled quotes
# inside) or anything up to the next comma.  The line gets a leading comma
# so every field, the first and empty ones included, is one match.
# Possessive quantifiers keep the matcher from recursing once per
# character on long quoted notes.
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'

# Cell texts read as missing, quoted or not, compared untrimmed.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "#NA", "NULL", "null", "NaN", "nan", "None",
               "<NA>")


def split_fields(line: Column) -> Column:
    """Raw fields of one CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)


def unquote_expr(f: Column) -> Column:
    """A field without its surrounding quotes, doubled quotes made single."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', ""), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def field_values(fields: Column) -> Column:
    """Fields unquoted, with the null tokens as nulls (one array pass)."""
    return F.transform(fields, lambda f: F.when(unquote_expr(f).isin(*NULL_TOKENS),
                                                F.lit(None).cast("string"))
                       .otherwise(unquote_expr(f)))


def field_at(values: Column, position: Column) -> Column:
    """Value at a 0-based position; null when the header lacks the column
    or the line is shorter."""
    return F.when(position.isNotNull(), F.get(values, position.cast("int")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no); repeated copies collapse."""
    return lines.groupBy("file", "line_no").agg(F.min("line").alias("line"))


def header_cells(lines: DataFrame) -> DataFrame:
    """(file, position, name): each header cell, trimmed, with the k-th
    repeat of a name (exact comparison) renamed name_k."""
    head = lines.where(F.col("line_no") == 1).select(
        "file", F.posexplode(split_fields(F.col("line"))).alias("position", "_raw"))
    head = head.withColumn("_name", F.coalesce(trim_ws(unquote_expr(F.col("_raw"))), F.lit("")))
    k = F.row_number().over(Window.partitionBy("file", "_name").orderBy("position")) - 1
    return head.withColumn("_k", k).select(
        "file", F.col("position").cast("int").alias("position"),
        F.when(F.col("_k") == 0, F.col("_name"))
        .otherwise(F.concat(F.col("_name"), F.lit("_"), F.col("_k").cast("string"))).alias("name"))


# Headers that name the columns as the landed order table does.
OWN_NAMES = {c: c for c in ORDER_TEXT_COLUMNS}


def file_headers(lines: DataFrame, names: dict[str, str] = OWN_NAMES) -> DataFrame:
    """Per file: header field count and the position of every canonical
    order column, which the headers call by `names` (exact name first, else
    the last name equal ignoring case)."""
    cells = header_cells(lines)
    aggs = [F.count(F.lit(1)).alias("expected")]
    for c in ORDER_TEXT_COLUMNS:
        aggs.append(F.min(F.when(F.col("name") == names[c], F.col("position"))).alias(f"_x_{c}"))
        aggs.append(F.max(F.when(F.lower(F.col("name")) == names[c].lower(), F.col("position")))
                    .alias(f"_i_{c}"))
    per_file = cells.groupBy("file").agg(*aggs)
    return per_file.select("file", "expected", *[
        F.coalesce(F.col(f"_x_{c}"), F.col(f"_i_{c}")).alias(f"pos_{c}")
        for c in ORDER_TEXT_COLUMNS])


def conform_columns(lines: DataFrame) -> DataFrame:
    """Per file and canonical column: the header position it reads from."""
    h = file_headers(distinct_lines(lines))
    stack = F.stack(F.lit(len(ORDER_TEXT_COLUMNS)), *[
        x for c in ORDER_TEXT_COLUMNS for x in (F.lit(c), F.col(f"pos_{c}"))])
    return h.select("file", stack.alias("column_name", "position"))


def positioned_lines(lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Distinct lines with their 1-based position among all lines ordered by
    file then line_no (header and empty lines included)."""
    d = distinct_lines(lines).select("file", "line_no", "line", F.lit(1).alias("_one"),
                                     F.floor(F.col("line_no") / F.lit(block_rows)).alias("_slice"))
    scanned = blocked_running_scan(d, [], ["file", "_slice"], "line_no", "_one")
    return scanned.select("file", "line_no", "line", F.col("pos").alias("row_seq"))


def parsed_lines(lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                 names: dict[str, str] = OWN_NAMES) -> DataFrame:
    """Data lines (not the header, not empty) with their fields, field
    count and the file's header layout."""
    headers = file_headers(distinct_lines(lines), names)
    body = positioned_lines(lines, block_rows).where(
        (F.col("line_no") != 1) & (F.length("line") > 0))
    body = body.withColumn("fields", split_fields(F.col("line")))
    return body.join(headers, "file").withColumn("n_fields", F.size("fields"))


def csv_rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines with more fields than their file's header."""
    p = parsed_lines(lines)
    return p.where(F.col("n_fields") > F.col("expected")).select(
        "file", "line_no", F.col("n_fields").cast("int").alias("fields"),
        F.col("expected").cast("int").alias("expected"), "line")


def raw_orders_from_csv(lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                        names: dict[str, str] = OWN_NAMES) -> DataFrame:
    """Kept data lines as raw order rows (all text, canonical names)."""
    p = parsed_lines(lines, block_rows, names).where(F.col("n_fields") <= F.col("expected"))
    p = p.withColumn("_values", field_values(F.col("fields")))
    return p.select("row_seq", *[
        field_at(F.col("_values"), F.col(f"pos_{c}")).alias(c) for c in ORDER_TEXT_COLUMNS])


def load_order_csv(lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                   names: dict[str, str] = OWN_NAMES) -> DataFrame:
    """Order lines from CSV exports, cleaned exactly like the sheet export."""
    return clean_order_columns(raw_orders_from_csv(lines, block_rows, names)).where(F.col("qty") != 0)
