"""The shared chain of a fulfilment run, from raw exports to classified lines.

    order export  -> clean -> match to stock -> contention -> status   (lines)
    stock export  -> clean -> finished goods -> latest -> consolidate (stock)
    sales sheet   -> month columns -> trailing window -> statistics

Each function returns a lazy DataFrame; nothing runs until a report is
written or collected.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.operators import matching, orders, planning, sales, stock
from stockpilot.sources import tables

# Export day of the landed tables; the sales cut-off month comes from it.
DEFAULT_AS_OF = dt.date(2026, 9, 15)


@dataclass(frozen=True)
class RunConfig:
    """Business parameters of a run."""
    as_of: dt.date = DEFAULT_AS_OF
    threshold: float = matching.DEFAULT_THRESHOLD
    fuzzy: bool = True
    controlled_family: str = "Acabado"
    control_flag: str = "CONTROLE"
    material_terms: tuple[str, ...] = stock.MATERIAL_FAMILY_TERMS
    issue_cap: int = 200
    issues_per_type: int = 50


DEFAULT_CONFIG = RunConfig()


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.load_order_lines(tables.read_order_lines(spark, data_dir))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.clean_stock_snapshots(tables.read_stock_snapshots(spark, data_dir))


def consolidated_stock(spark: SparkSession, data_dir: str,
                       cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return stock.load_stock(tables.read_stock_snapshots(spark, data_dir), cfg.material_terms)


def sales_stats(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return sales.sales_statistics(tables.read_sales_grid(spark, data_dir), cfg.as_of)


def match(order_df: DataFrame, stock_df: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every order line with its stock, exact or fuzzy, one row per line."""
    key_map = matching.match_keys(order_df.select("sku_key"), stock_df, cfg.threshold, cfg.fuzzy)
    return matching.attach_stock(order_df, key_map, stock_df)


def classify(matched: DataFrame) -> DataFrame:
    return planning.classify(planning.flag_contention(matched))


def classified_lines(order_df: DataFrame, stock_df: DataFrame,
                     cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return classify(match(order_df, stock_df, cfg))


def controlled_stock(snapshot_df: DataFrame, stats: DataFrame,
                     cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Controlled finished goods: flagged family rows, latest per company,
    summed over companies, with sales statistics and coverage."""
    kept = stock.filter_controlled_goods(snapshot_df, cfg.controlled_family, cfg.control_flag)
    latest = stock.latest_stock_snapshot(kept)
    summed = stock.consolidate_stock(
        latest, label_cols=("description", "brand", "model"),
        summed=("on_hand", "future_stock", "outbound", "inbound", "painted", "bottles"),
        mean_cost=False)
    return planning.controlled_coverage(sales.attach_sales_stats(summed, stats))


def empty_sales_stats(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], sales.SALES_STATS_SCHEMA)
