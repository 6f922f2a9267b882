"""Where missing units come from: production, purchase and other companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Production steps in the order in which they are used, with the stock that
# each can turn into finished units.
SOURCES = {"fill": "painted", "paint": "bottles", "arrive": "inbound"}
SMALLEST_TRANSFER = 0.001


def production_plan(matched: DataFrame, stock: DataFrame) -> DataFrame:
    """Units of each product to fill, paint, await and buy, so that all open
    orders and the minimum stock are met and every unit is used once.

    Products are those of `stock` and, for lines without a match, their own
    keys with the amounts on their first line.  Lines are summed before the
    join, so a best-selling product stays one row."""
    amounts = ("on_hand", "min_stock", *SOURCES.values())
    own = F.struct(*amounts)
    demand = (matched.withColumn("product", F.coalesce("stock_key", "sku_key")).where("product <> ''")
              .groupBy("product").agg(F.sum("qty").alias("demand"), F.min_by(own, "row_seq").alias("line")))
    held = stock.where("sku_key <> ''").select(F.col("sku_key").alias("product"), own.alias("held"))
    plan = (demand.join(held, "product", "full")
            .select("product", F.coalesce("demand", F.lit(0.0)).alias("demand"), F.coalesce("held", "line").alias("has"))
            .select("product", "demand", "has.*")
            .withColumn("need", F.greatest(F.col("demand") + F.col("min_stock") - F.col("on_hand"), F.lit(0.0)))
            .withColumn("buy", F.col("need")))
    for step, source in SOURCES.items():
        plan = (plan.withColumn(step, F.least("buy", F.greatest(source, F.lit(0.0))))
                .withColumn("buy", F.col("buy") - F.col(step)))
    return plan.select("product", "demand", "on_hand", "need", *SOURCES, "buy")


def company_transfers(matched: DataFrame, latest: DataFrame) -> DataFrame:
    """Units to move between companies so that each can ship its own orders.

    Own stock serves own orders first.  What is missing and what is spare are
    then laid along one line per product, both by company name: each stretch
    between two borders has one taker and one giver.  A product has one row
    per company here, however many orders want it."""
    wanted = matched.where("stock_key IS NOT NULL").select("stock_key", "company", F.col("qty").alias("units"))
    held = latest.select(F.col("sku_key").alias("stock_key"), "company", (-F.col("on_hand")).alias("units"))
    # Returns can outweigh orders, and balances can be negative: neither counts below zero.
    missing = (wanted.groupBy("stock_key", "company").agg(F.greatest(F.sum("units"), F.lit(0.0)).alias("units"))
               .unionByName(held.withColumn("units", F.least("units", F.lit(0.0))))
               .where("company <> ''").groupBy("stock_key", "company").agg(F.sum("units").alias("units"))
               .where("units <> 0").withColumn("gives", F.col("units") < 0))
    side = Window.partitionBy("stock_key", "gives").orderBy("company")
    line = Window.partitionBy("stock_key").orderBy("border", "gives")
    onward = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (missing.withColumn("border", F.sum(F.abs("units")).over(side))
            .withColumn("from_company", F.first(F.when(F.col("gives"), F.col("company")), ignorenulls=True).over(onward))
            .withColumn("to_company", F.first(F.when(~F.col("gives"), F.col("company")), ignorenulls=True).over(onward))
            .withColumn("units", F.col("border") - F.lag("border", 1, 0.0).over(line))
            .where("from_company IS NOT NULL AND to_company IS NOT NULL")
            .groupBy("stock_key", "from_company", "to_company").agg(F.sum("units").alias("units"))
            .where(F.col("units") >= SMALLEST_TRANSFER))
