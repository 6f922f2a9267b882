"""Runnable jobs: each takes a SparkSession and the folder holding the landed
exports (`order_lines`, `order_csv_lines`, `stock_snapshots`, `sales_grid`,
`company_tags` as Parquet) and returns a DataFrame.

The defaults are the business parameters of a normal daily run; search
jobs take the drill-down filter values as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.functions.text import clean_text
from stockpilot.operators import forecast, matching, orders, planning, quality, reports, sales, stock, supply
from stockpilot.plans import core
from stockpilot.plans.core import DEFAULT_CONFIG, RunConfig
from stockpilot.sinks import output_root, write_table
from stockpilot.sources import csv_lines, sheet, tables



def _stored(spark: SparkSession, data_dir: str, job: str, df: DataFrame,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's table to its output folder and return it read back."""
    return write_table(df, output_root(spark, None, job, data_dir), partition_by).select(*df.columns)


# ------------------------------------------------------------- loading


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, keyed pending order lines (zero-quantity rows dropped)."""
    table = core.order_lines(spark, data_dir)
    return _stored(spark, data_dir, "load_order_lines", table)


def load_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines parsed from raw CSV export lines by each file's header."""
    table = csv_lines.load_order_csv(tables.read_order_csv_lines(spark, data_dir))
    return _stored(spark, data_dir, "load_order_csv", table)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines with more fields than their file's header (quarantine)."""
    table = csv_lines.csv_rejected_lines(tables.read_order_csv_lines(spark, data_dir))
    return _stored(spark, data_dir, "csv_rejected_lines", table)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header position of each canonical order column, per CSV file."""
    return csv_lines.conform_columns(tables.read_order_csv_lines(spark, data_dir))


def load_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated finished-goods stock, one row per product key."""
    table = core.consolidated_stock(spark, data_dir)
    return _stored(spark, data_dir, "load_stock", table)


def load_sales_history(spark: SparkSession, data_dir: str,
                       as_of: dt.date = core.DEFAULT_AS_OF) -> DataFrame:
    """Six-month mean and twelve-month peak sales per product key."""
    table = sales.sales_statistics(tables.read_sales_grid(spark, data_dir), as_of)
    return _stored(spark, data_dir, "load_sales_history", table)


# ------------------------------------------------------------- cleansing


def normalize_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.normalize_product_keys(tables.read_order_lines(spark, data_dir))


def cleanse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.cleanse_numbers(tables.read_order_lines(spark, data_dir))


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.standardize_dates(tables.read_order_lines(spark, data_dir))


def repair_error_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.repair_error_cells(tables.read_order_lines(spark, data_dir))


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw order column: non-null cells and whether the column is kept."""
    return orders.column_profile(tables.read_order_lines(spark, data_dir))


def dedupe_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet.dedupe_headers(spark, tables.read_sales_grid(spark, data_dir))


def promote_sheet_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet.promote_sheet_header(tables.read_sales_grid(spark, data_dir))


def clean_stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.snapshots(spark, data_dir)


def exclude_material_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.exclude_material_families(core.snapshots(spark, data_dir)).select(
        "row_seq", "sku_key", "family")


def filter_controlled_goods(spark: SparkSession, data_dir: str,
                            cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return stock.filter_controlled_goods(core.snapshots(spark, data_dir), cfg.controlled_family,
                                         cfg.control_flag).select("row_seq", "sku_key", "company",
                                                                  "period")


def distinct_stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.distinct_stock_rows(tables.read_stock_snapshots(spark, data_dir))


def latest_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = stock.latest_stock_snapshot(
        stock.exclude_material_families(core.snapshots(spark, data_dir)))
    return latest.select("company", "sku_key", "row_seq", "period", "on_hand", "superseded")


def company_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = stock.latest_stock_snapshot(
        stock.exclude_material_families(core.snapshots(spark, data_dir)))
    return stock.company_stock_position(latest)


def stock_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance changes between snapshot months, per product and company."""
    return stock.stock_movement(stock.exclude_material_families(core.snapshots(spark, data_dir)))


def forecast_sales(spark: SparkSession, data_dir: str, as_of: dt.date = core.DEFAULT_AS_OF) -> DataFrame:
    """Expected sales of each product in the next three months."""
    return forecast.forecast_sales(tables.read_sales_grid(spark, data_dir), as_of)


def unpivot_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.unpivot_monthly_sales(tables.read_sales_grid(spark, data_dir))


def trailing_months(spark: SparkSession, data_dir: str,
                    as_of: dt.date = core.DEFAULT_AS_OF) -> DataFrame:
    return sales.trailing_months(tables.read_sales_grid(spark, data_dir), as_of)


def attach_sales_stats(spark: SparkSession, data_dir: str,
                       cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    joined = sales.attach_sales_stats(core.consolidated_stock(spark, data_dir, cfg),
                                      core.sales_stats(spark, data_dir, cfg))
    return joined.select("sku_key", "on_hand", "avg_6m", "peak_12m", "has_sales")


# ------------------------------------------------------------- matching


def _orders_and_stock(spark: SparkSession, data_dir: str, cfg: RunConfig):
    return core.order_lines(spark, data_dir), core.consolidated_stock(spark, data_dir, cfg)


def match_products_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    o, s = _orders_and_stock(spark, data_dir, DEFAULT_CONFIG)
    return matching.exact_match_flags(o, s)


def _missed_keys(o: DataFrame, s: DataFrame) -> DataFrame:
    keys = o.select(F.col("sku_key").alias("order_key")).distinct()
    return keys.join(s.select(F.col("sku_key").alias("order_key")), "order_key", "left_anti")


def match_products_fuzzy(spark: SparkSession, data_dir: str,
                         cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Best stock key (score >= threshold) for each order key without an
    exact match; exact against a brute-force comparison."""
    o, s = _orders_and_stock(spark, data_dir, cfg)
    return matching.fuzzy_match_keys(_missed_keys(o, s),
                                     s.select(F.col("sku_key").alias("stock_key")), cfg.threshold)


def match_products_fuzzy_approx(spark: SparkSession, data_dir: str,
                                cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fuzzy match of keys that differ in one word; faster, may miss a few."""
    o, s = _orders_and_stock(spark, data_dir, cfg)
    return matching.fuzzy_match_keys_approx(_missed_keys(o, s),
                                            s.select(F.col("sku_key").alias("stock_key")), cfg.threshold)


def fuzzy_match_review(spark: SparkSession, data_dir: str,
                       cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fuzzy-matched order keys with choice and runner-up, to check near-ties."""
    o, s = _orders_and_stock(spark, data_dir, cfg)
    return matching.match_review(_missed_keys(o, s), s.select(F.col("sku_key").alias("stock_key")),
                                 cfg.threshold)


def match_orders_to_stock(spark: SparkSession, data_dir: str,
                          cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    o, s = _orders_and_stock(spark, data_dir, cfg)
    m = core.match(o, s, cfg)
    return m.select("row_seq", "sku_key", "stock_key", "match_type", "match_score",
                    *matching.STOCK_VALUE_COLUMNS, *matching.STOCK_LABEL_COLUMNS,
                    "stock_description")


def unmatched_products(spark: SparkSession, data_dir: str,
                       cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    o, s = _orders_and_stock(spark, data_dir, cfg)
    return matching.unmatched_products(core.match(o, s, cfg))


# ------------------------------------------------------------- planning


def _lines(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    o, s = _orders_and_stock(spark, data_dir, cfg)
    return core.classified_lines(o, s, cfg)


def flag_contention(spark: SparkSession, data_dir: str,
                    cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    o, s = _orders_and_stock(spark, data_dir, cfg)
    return planning.contention_detail(core.match(o, s, cfg))


def classify_order_lines(spark: SparkSession, data_dir: str,
                         cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return _lines(spark, data_dir, cfg).select(
        *planning.CLASSIFIED_COLUMNS)


def allocate_stock_fifo(spark: SparkSession, data_dir: str,
                        cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    table = planning.allocation_report(_lines(spark, data_dir, cfg))
    return _stored(spark, data_dir, "allocate_stock_fifo", table)


def allocate_by_stock_key(spark: SparkSession, data_dir: str,
                          cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    o, s = _orders_and_stock(spark, data_dir, cfg)
    return planning.allocate_by_stock_key(core.match(o, s, cfg))


def shippable_orders(spark: SparkSession, data_dir: str,
                     cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders that can leave whole when no unit of stock is promised twice."""
    o, s = _orders_and_stock(spark, data_dir, cfg)
    return planning.shippable_orders(core.match(o, s, cfg), reports.order_group())


def status_changes(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines that became pickable or got blocked by this month's stock figures."""
    o, s = _orders_and_stock(spark, data_dir, cfg)
    earlier = stock.before_month(tables.read_stock_snapshots(spark, data_dir), cfg.as_of)
    return planning.status_changes(
        core.classified_lines(o, stock.load_stock(earlier, cfg.material_terms), cfg), core.classified_lines(o, s, cfg))


def production_plan(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units of each product to fill, paint, await and buy."""
    o, s = _orders_and_stock(spark, data_dir, cfg)
    return supply.production_plan(core.match(o, s, cfg), s)


def company_transfers(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units to move between companies so that each can ship its own orders."""
    o, s = _orders_and_stock(spark, data_dir, cfg)
    latest = stock.latest_stock_snapshot(stock.exclude_material_families(core.snapshots(spark, data_dir), cfg.material_terms))
    return supply.company_transfers(core.match(o, s, cfg), latest)


def diagnose_bottlenecks(spark: SparkSession, data_dir: str,
                         cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    table = planning.diagnose_bottlenecks(_lines(spark, data_dir, cfg))
    return _stored(spark, data_dir, "diagnose_bottlenecks", table)


def sku_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.sku_demand_summary(_lines(spark, data_dir)).select(
        "sku_key", "lines", "demand", "n_orders", "n_customers", "description", "company",
        "on_hand")


def action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    table = planning.action_plan(_lines(spark, data_dir))
    return _stored(spark, data_dir, "action_plan", table, ["bucket"])


def controlled_stock_coverage(spark: SparkSession, data_dir: str,
                              cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    table = core.controlled_stock(core.snapshots(spark, data_dir),
                                  core.sales_stats(spark, data_dir, cfg), cfg)
    return _stored(spark, data_dir, "controlled_stock_coverage", table)


# ------------------------------------------------------------- quality


def negative_stock_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    o, s = _orders_and_stock(spark, data_dir, DEFAULT_CONFIG)
    return quality.negative_stock_issues(core.match(o, s))


def uncontested_shortage_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.uncontested_shortage_issues(_lines(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str,
                        cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    table = quality.data_quality_report(_lines(spark, data_dir, cfg), cfg.issue_cap)
    return _stored(spark, data_dir, "data_quality_report", table)


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled cells that cleaning turns into zero or no date."""
    return quality.unreadable_cells(tables.read_order_lines(spark, data_dir), tables.read_stock_snapshots(spark, data_dir),
                                    tables.read_sales_grid(spark, data_dir))


def issue_digest(spark: SparkSession, data_dir: str,
                 cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return quality.issue_digest(quality.data_quality_report(_lines(spark, data_dir, cfg),
                                                            cfg.issue_cap), cfg.issues_per_type)


# ------------------------------------------------------------- reports


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_kpis(_lines(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.run_summary(_lines(spark, data_dir))


def volume_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_by_dimension(core.order_lines(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_distribution(_lines(spark, data_dir))


def top_short_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.top_short_products(_lines(spark, data_dir), k)


def top_short_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.top_short_customers(_lines(spark, data_dir), k)


def top_customers_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_customers_by_volume(core.order_lines(spark, data_dir), k)


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_rollup(_lines(spark, data_dir))


def number_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return reports.number_order_lines(lines, planning.allocation_report(lines))


def allocation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.allocation_rollup(planning.allocation_report(_lines(spark, data_dir)))


def bottleneck_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bottleneck_rollup(planning.diagnose_bottlenecks(_lines(spark, data_dir)))


def action_plan_counts(spark: SparkSession, data_dir: str, company: str = "") -> DataFrame:
    return reports.action_plan_counts(planning.action_plan(_lines(spark, data_dir)), company)


def brand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_rollup(controlled_stock_coverage(spark, data_dir))


def search_order_lines(spark: SparkSession, data_dir: str, text: str = "argan",
                       status: str = "", company: str = "Brisa Beauty S.A.", seller: str = "",
                       priority: str = "1") -> DataFrame:
    return reports.search_order_lines(_lines(spark, data_dir), text, status, company, seller,
                                      priority)


def search_allocation(spark: SparkSession, data_dir: str, text: str = "shampoo",
                      company: str = "") -> DataFrame:
    return reports.search_allocation(planning.allocation_report(_lines(spark, data_dir)), text,
                                     company)


def search_bottlenecks(spark: SparkSession, data_dir: str, text: str = "buy",
                       company: str = "Aurora Cosméticos Ltda") -> DataFrame:
    return reports.search_bottlenecks(planning.diagnose_bottlenecks(_lines(spark, data_dir)),
                                      text, company)


def search_controlled_stock(spark: SparkSession, data_dir: str, text: str = "argan") -> DataFrame:
    return reports.search_controlled_stock(controlled_stock_coverage(spark, data_dir), text)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.facet_values(core.order_lines(spark, data_dir))


def band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return reports.band_metrics(lines, reports.order_rollup(lines), reports.executive_kpis(lines),
                                planning.diagnose_bottlenecks(lines),
                                controlled_stock_coverage(spark, data_dir))


def tag_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    companies = tables.read_order_lines(spark, data_dir).select(
        clean_text("company").alias("company"))
    return reports.tag_companies(companies, tables.read_company_tags(spark, data_dir))


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_order(planning.diagnose_bottlenecks(_lines(spark, data_dir)),
                                controlled_stock_coverage(spark, data_dir))


def display_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display order of order lines, stages and sellers."""
    return reports.display_positions(core.order_lines(spark, data_dir))


def customer_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_fill_report(_lines(spark, data_dir))


def seller_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seller_backlog(_lines(spark, data_dir))


def description_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.description_spellings(core.order_lines(spark, data_dir))


def coverage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coverage_alerts(controlled_stock_coverage(spark, data_dir))
