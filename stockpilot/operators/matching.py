"""Order lines to consolidated stock: exact key match, then fuzzy match of the
remaining keys by token-sorted character similarity.

Matching is decided once per distinct product key, never per line: the key
set is small next to the lines and free of the line-level skew.  The result
is a key map (sku_key -> stock_key) joined back to the lines.

A score of 85 allows edits (inserted and deleted characters) of 15 % of the
two lengths together.  For few edits `segments` finds every partner by an
equi-join, so the closest partners are sought there first.  A partner found
so is the best one: any better one has fewer edits and was found as well.
For many edits segments get so short that they hardly tell keys apart.  So
keys without a close partner meet the stock keys in blocks, each pair of
blocks in a task of its own, where counts of shared characters rule out
nearly all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpilot.functions.text import product_key, token_sorted
from stockpilot.operators import segments
from stockpilot.operators.similarity import closest_two, lcs_udf
from stockpilot.session import parallelism, written

DEFAULT_THRESHOLD = 85.0

# Partners from this score on are sought first; most misspelt keys have one.
CLOSE_SCORE = 97.0

# The approximate match seeks no better partner than one with this score.
GOOD_SCORE = 90.0

# Keys that are equal but for one word have at least this share in common.
KEPT_SHARE = 0.4

# Keys of either side that one task compares.
REVIEW_BLOCK = 8192

STOCK_VALUE_COLUMNS = (
    "on_hand", "future_stock", "outbound", "inbound", "sales", "min_stock", "painted",
    "bottles", "unit_cost",
)
STOCK_LABEL_COLUMNS = ("brand", "model", "family")

KEY_MATCH_SCHEMA = "order_key string, stock_key string, score double"


def _forms(keys: DataFrame, key_col: str) -> DataFrame:
    return keys.select(F.col(key_col).alias("key"), token_sorted(F.col(key_col)).alias("form"))


def score_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Exact score of candidate form pairs that pass the length band and
    the Levenshtein bound; only pairs at or above the threshold remain."""
    la, lb = F.length("lform"), F.length("rform")
    n = la + lb
    ratio = (200.0 - threshold) / threshold
    band = (F.least(la, lb) * F.lit(ratio) + F.lit(1e-9)) >= F.greatest(la, lb)
    edit_share = (100.0 - threshold) / 100.0
    max_edits = f"CAST(FLOOR((length(lform) + length(rform)) * {edit_share!r} + 1e-9) AS INT)"
    lev_ok = F.expr(f"levenshtein(lform, rform, {max_edits})") >= 0
    kept = pairs.where((n > 0) & band & lev_ok)
    # Marked non-deterministic, so that the filter below doesn't compute it a second time.
    scored = kept.withColumn("lcs", lcs_udf.asNondeterministic()("lform", "rform")).withColumn(
        "score", F.lit(200.0) * F.col("lcs") / n)
    return scored.where(F.col("score") >= F.lit(threshold)).select("lform", "rform", "score")


def _best_partners(right: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Per form, the stock key of the best-scoring pair, ties to the smaller key."""
    best = F.min_by(F.struct("stock_key", "score"), F.struct(-F.col("score"), F.col("stock_key")))
    return (score_pairs(pairs, threshold).join(right.withColumnRenamed("form", "rform"), "rform")
            .groupBy("lform").agg(best.alias("b")).select(F.col("lform").alias("form"), "b.stock_key", "b.score"))


def _forms_to_match(order_keys: DataFrame, stock_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = written(_forms(order_keys, "order_key").withColumnRenamed("key", "order_key"), "order-forms")
    right = written(_forms(stock_keys, "stock_key").groupBy("form")
                    .agg(F.min("key").alias("stock_key")), "stock-forms")
    return left, right


def _with_partners(left: DataFrame, found: DataFrame) -> DataFrame:
    return left.join(found, "form", "left").select("order_key", "stock_key", "score")


def _in_reach(forms: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Forms that aren't too short or too long for every stock form."""
    sizes = right.where("form <> ''").agg(F.min(F.length("form")).alias("least"), F.max(F.length("form")).alias("most")).first()
    ratio = (200.0 - threshold) / threshold
    return forms.where(F.length("form").between((sizes["least"] or 0) / ratio - 1e-9, (sizes["most"] or 0) * ratio + 1e-9)
                       & (F.col("form") != ""))


def _closest_two(asked: DataFrame, stock: DataFrame) -> DataFrame:
    """For each `order_key` the best two keys of `stock` (key, form) that
    score `least` or more, as an array `b` of negated score and stock_key.
    `asked` has the columns key, form and least.

    Both sides are cut into blocks, and each pair of blocks is one bounded
    task."""
    asked, stock = written(asked, "asked-forms"), written(stock, "stock-forms")
    tasks, queries, held = parallelism(asked.sparkSession), asked.count(), stock.count()
    rows = max(1, -(-queries // REVIEW_BLOCK), min(tasks, -(-queries // 256)))
    columns = max(1, -(-held // REVIEW_BLOCK))

    def placed(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    # An explicit number of partitions keeps small tables with much work apart.
    parts = max(tasks, min(rows * columns, 4096))
    left = placed(asked, "r", rows, "c", columns).repartition(parts, "r", "c").groupBy("r", "c")
    right = placed(stock, "c", columns, "r", rows).repartition(parts, "r", "c").groupBy("r", "c")
    found = left.cogroup(right).applyInArrow(closest_two, "order_key string, stock_key string, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "stock_key"))), 1, 2)
    return found.groupBy("order_key").agg(best.alias("b"))


def _close_partners(left: DataFrame, right: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Forms of `left` that can have a partner at all, and the best partners
    of those that have a close one."""
    # Signing long forms costs much, and many are too long for any partner.
    forms, close = _in_reach(left.select("form").distinct(), right, threshold), max(CLOSE_SCORE, threshold)
    pairs = segments.candidate_pairs(written(segments.signed(_in_reach(forms, right, close)), "signed-forms"),
                                     written(segments.signed(right.select("form")), "signed-forms"), 1.0 - close / 100.0)
    return forms, written(_best_partners(right, pairs, close), "form-partners")


def _with_distant(forms: DataFrame, found: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """`found` and the best partners of all other forms."""
    if threshold >= CLOSE_SCORE:
        return found
    rest = forms.join(found, "form", "left_anti")
    distant = _closest_two(rest.select(F.col("form").alias("key"), "form", F.lit(float(threshold)).alias("least")),
                           right.select(F.col("stock_key").alias("key"), "form"))
    return found.unionByName(distant.select(F.col("order_key").alias("form"), F.col("b")[0]["stock_key"].alias("stock_key"),
                                            (-F.col("b")[0]["low"]).alias("score")))


def fuzzy_match_keys(order_keys: DataFrame, stock_keys: DataFrame,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """For each order key, the best-scoring stock key at or above the
    threshold (ties to the smaller stock key), else nulls.

    order_keys: column `order_key`; stock_keys: column `stock_key`."""
    left, right = _forms_to_match(order_keys, stock_keys)
    forms, found = _close_partners(left, right, threshold)
    return _with_partners(left, _with_distant(forms, found, right, threshold))


def _without_a_word(forms: DataFrame, name: str) -> DataFrame:
    """Each form with what is left of it without one of its words, if that is
    at least KEPT_SHARE of it."""
    words = F.split("form", " ")
    rest = F.transform(F.sequence(F.lit(0), F.size(words) - 1),
                       lambda a: F.array_join(F.filter(words, lambda word, at: at != a), " "))
    rows = forms.select(F.col("form").alias(name), F.explode(F.array_distinct(rest)).alias("rest"))
    return rows.where(F.length("rest") >= F.length(name) * F.lit(KEPT_SHARE))


def fuzzy_match_keys_approx(order_keys: DataFrame, stock_keys: DataFrame,
                            threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Like `fuzzy_match_keys` for very large catalogues: a partner that is
    equal but for one word and scores GOOD_SCORE is taken without looking at
    the rest of the stock keys, so a better one can be missed.  Every match
    returned has its true score."""
    left, right = _forms_to_match(order_keys, stock_keys)
    forms, found = _close_partners(left, right, threshold)
    good = max(GOOD_SCORE, threshold)
    la, lb = F.length("lform"), F.length("rform")
    ratio = (200.0 - good) / good
    tasks = parallelism(left.sparkSession)
    pairs = (_without_a_word(forms.join(found, "form", "left_anti").repartition(tasks, "form"), "lform")
             .join(_without_a_word(right.repartition(tasks, "form"), "rform"), "rest")
             .where(F.greatest(la, lb) <= F.least(la, lb) * F.lit(ratio) + F.lit(1e-9))
             .select("lform", "rform").distinct())
    found = found.unionByName(written(_best_partners(right, pairs, good), "form-partners"))
    return _with_partners(left, _with_distant(forms, found, right, threshold))


def _runner_up_bounds(matched: DataFrame, stock: DataFrame) -> DataFrame:
    """For keys of `matched` (key, form, chosen: the form of its choice) the
    best score of a few stock forms that are equal to the choice but for one
    word.  The runner-up scores as much or more."""
    by_hash = F.xxhash64("rform")
    some = F.array(F.min("rform"), F.max("rform"), F.min_by("rform", by_hash), F.max_by("rform", by_hash))
    others = _without_a_word(stock.select("form").distinct(), "rform").groupBy("rest").agg(some.alias("others"))
    pairs = (_without_a_word(matched.select(F.col("chosen").alias("form")).distinct(), "chosen").join(others, "rest")
             .select("chosen", F.explode("others").alias("other")).where("other <> chosen").distinct())
    score = F.lit(200.0) * F.col("common") / (F.length("form") + F.length("other"))
    return (matched.join(pairs, "chosen").repartition(parallelism(matched.sparkSession))
            .withColumn("common", lcs_udf("form", "other")).withColumn("score", score)
            .groupBy("key").agg(F.max("score").alias("least")))


def match_review(order_keys: DataFrame, stock_keys: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Matched order keys with the choice of `fuzzy_match_keys` and the best
    of all other stock keys, however low it scores; equal scores go to the
    smaller stock key.

    No threshold bounds the runner-up, so each matched key meets every stock
    key.  A few likely ones are scored first, which spares most exact
    comparisons with the others."""
    matched = written(fuzzy_match_keys(order_keys, stock_keys, threshold).where("stock_key IS NOT NULL")
                      .select(F.col("order_key").alias("key"), token_sorted("order_key").alias("form"),
                              token_sorted("stock_key").alias("chosen")), "matched-forms")
    # Of keys that differ in word order only, two can be choice and runner-up.
    by_form = (_forms(stock_keys, "stock_key").distinct().groupBy("form")
               .agg(F.slice(F.array_sort(F.collect_set("key")), 1, 2).alias("keys")))
    stock = written(by_form.select("form", F.explode("keys").alias("key")), "stock-forms")
    asked = (matched.join(_runner_up_bounds(matched, stock), "key", "left")
             .select("key", "form", F.coalesce("least", F.lit(0.0)).alias("least")))
    return _closest_two(asked, stock).select(
        "order_key", F.get("b", F.lit(0))["stock_key"].alias("stock_key"), (-F.get("b", F.lit(0))["low"]).alias("score"),
        F.get("b", F.lit(1))["stock_key"].alias("runner_up_key"), (-F.get("b", F.lit(1))["low"]).alias("runner_up_score"))


def match_keys(order_keys: DataFrame, stock: DataFrame, threshold: float = DEFAULT_THRESHOLD,
               fuzzy: bool = True) -> DataFrame:
    """Key map for distinct order keys: (sku_key, stock_key, match_type,
    match_score).  Exact first; only the misses are scored."""
    stock_keys = stock.select(F.col("sku_key").alias("stock_key")).distinct()
    keys = order_keys.select("sku_key").distinct()
    exact = keys.join(stock_keys, keys["sku_key"] == stock_keys["stock_key"], "left_semi")
    exact = exact.select("sku_key", F.col("sku_key").alias("stock_key"),
                         F.lit("exact").alias("match_type"), F.lit(100.0).alias("match_score"))
    missed = keys.join(stock_keys, keys["sku_key"] == stock_keys["stock_key"], "left_anti")
    if fuzzy:
        found = fuzzy_match_keys(missed.select(F.col("sku_key").alias("order_key")),
                                 stock_keys, threshold)
        rest = found.select(
            F.col("order_key").alias("sku_key"), "stock_key",
            F.when(F.col("stock_key").isNotNull(), F.lit("fuzzy")).otherwise(F.lit("none"))
            .alias("match_type"),
            F.col("score").alias("match_score"))
    else:
        rest = missed.select("sku_key", F.lit(None).cast("string").alias("stock_key"),
                             F.lit("none").alias("match_type"),
                             F.lit(None).cast("double").alias("match_score"))
    return exact.unionByName(rest)


def attach_stock(orders: DataFrame, key_map: DataFrame, stock: DataFrame) -> DataFrame:
    """Every order line with its stock (one row per line).  Matched lines
    take the stock row's values; unmatched lines keep their own balance,
    inbound, sales and bottles cells and 0 / '' elsewhere."""
    s = stock.select(
        F.col("sku_key").alias("stock_key"), *STOCK_VALUE_COLUMNS, *STOCK_LABEL_COLUMNS,
        F.col("description").alias("stock_description"))
    per_key = key_map.join(s, "stock_key", "left")
    joined = orders.join(per_key, "sku_key", "left")
    matched = F.col("stock_key").isNotNull()
    own = {"on_hand": "line_on_hand", "inbound": "line_inbound", "sales": "line_sales",
           "bottles": "line_bottles"}
    values = [
        F.when(matched, F.col(c)).otherwise(F.col(own[c]) if c in own else F.lit(0.0)).alias(c)
        for c in STOCK_VALUE_COLUMNS
    ]
    labels = [F.when(matched, F.col(c)).otherwise(F.lit("")).alias(c)
              for c in (*STOCK_LABEL_COLUMNS, "stock_description")]
    order_cols = [c for c in orders.columns]
    return joined.select(
        *order_cols, "stock_key",
        F.coalesce(F.col("match_type"), F.lit("none")).alias("match_type"),
        "match_score", *values, *labels,
    )


def exact_match_flags(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Per line: whether its key is a stock key (company plays no part).  A
    blank key never is."""
    keys = (stock.where("sku_key <> ''")
            .select(F.col("sku_key").alias("_k"), F.lit(True).alias("_m")).distinct())
    return (orders.join(keys, orders["sku_key"] == keys["_k"], "left")
            .select("row_seq", "sku_key", F.coalesce("_m", F.lit(False)).alias("matched")))


def unmatched_products(matched: DataFrame) -> DataFrame:
    """Descriptions of lines matched neither exactly nor fuzzily."""
    return (matched.where(F.col("match_type") == "none")
            .groupBy("description").agg(F.count(F.lit(1)).alias("lines"))
            .select("description", "lines", product_key("description").alias("sku_key")))
