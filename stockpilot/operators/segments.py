"""Pairs of similar strings by an index of segments at their places.

If at most d characters are inserted or deleted between two strings, and one
of them is cut into d + 1 segments, then one segment occurs unchanged in the
other: at least one is left over, whichever the edits hit.  Of these there
is one with no more edits before it than segments before it, and likewise
after it, which bounds how far it has moved (Li, Deng, Wang and Feng,
PASS-JOIN, VLDB 2011).  So the pairs come from an equi-join on segments.

A signature of fixed size then removes most pairs that share a segment only:
every character, numbered by occurrence, flips one of 128 bits.  Each bit in
which two signatures differ needs an edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpilot.session import parallelism

# A larger share would leave short strings with more segments than characters.
LARGEST_SHARE = 0.3


def _whole(c: Column) -> Column:
    return F.floor(c + F.lit(1e-9)).cast("int")


def _segment_count(length: Column, share: float) -> Column:
    """One more than the edits to the longest partner."""
    longest = _whole(length * F.lit((1 + share) / (1 - share)))
    return _whole((length + longest) * F.lit(share)) + 1


def signed(forms: DataFrame) -> DataFrame:
    """Forms with their length and signature.  Each step is its own column,
    so that no step runs again for every character."""
    chars = forms.select("form", F.length("form").alias("size"),
                         F.array_sort(F.filter(F.split("form", ""), lambda c: F.length(c) > 0)).alias("chars"))
    places = F.transform("chars", lambda c, i: F.pmod(F.xxhash64(c, i - F.array_position("chars", c)), F.lit(128)).cast("int"))
    bits = chars.select("form", "size", places.alias("bits"))

    def flipped(half: int) -> Column:
        return F.aggregate(F.filter("bits", lambda b: F.floor(b / 64) == half), F.lit(0).cast("long"),
                           lambda acc, b: acc.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), b % 64)))

    return bits.select("form", "size", flipped(0).alias("low_bits"), flipped(1).alias("high_bits"))


def _index(forms: DataFrame, share: float) -> DataFrame:
    """One row for each segment of each form."""
    rows = forms.withColumn("parts", _segment_count(F.col("size"), share))
    rows = rows.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    start = F.floor(F.col("size") * F.col("at") / F.col("parts")).cast("int")
    end = F.floor(F.col("size") * (F.col("at") + 1) / F.col("parts")).cast("int")
    return rows.select(F.col("form").alias("rform"), F.col("size").alias("rsize"), F.col("low_bits").alias("rlow"),
                       F.col("high_bits").alias("rhigh"), "parts", "at", start.alias("start"),
                       F.substring("form", start + 1, end - start).alias("segment"))


def _probes(forms: DataFrame, share: float) -> DataFrame:
    """Every substring of a form that is as long as a segment of a partner."""
    length = F.col("size")
    partners = F.sequence(F.greatest(F.ceil(length * F.lit((1 - share) / (1 + share)) - F.lit(1e-9)).cast("int"), F.lit(1)),
                          _whole(length * F.lit((1 + share) / (1 - share))))
    widths = F.array_distinct(F.flatten(F.transform(partners, lambda m: F.array(
        F.floor(m / _segment_count(m, share)).cast("int"), F.ceil(m / _segment_count(m, share)).cast("int")))))
    rows = forms.withColumn("width", F.explode(widths))
    rows = rows.where("width <= size").withColumn("place", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("width"))))
    return rows.select(F.col("form").alias("lform"), F.col("size").alias("lsize"), F.col("low_bits").alias("llow"),
                       F.col("high_bits").alias("lhigh"), "place",
                       F.substring("form", F.col("place") + 1, F.col("width")).alias("segment"))


def candidate_pairs(left: DataFrame, right: DataFrame, share: float) -> DataFrame:
    """Distinct pairs (`lform`, `rform`) of two tables from `signed`, among
    them all pairs with edits of at most `share` of their summed length.
    Empty forms have no partner."""
    if share > LARGEST_SHARE:
        raise ValueError(f"edits of more than {LARGEST_SHARE:.0%} are not supported")
    right = right.where("form <> ''")
    sizes = right.agg(F.min("size").alias("least"), F.max("size").alias("most")).first()
    if sizes["least"] is None:
        return left.select(F.col("form").alias("lform"), F.col("form").alias("rform")).limit(0)
    in_reach = F.col("size").between(sizes["least"] * (1 - share) / (1 + share) - 1e-9,
                                     sizes["most"] * (1 + share) / (1 - share) + 1e-9)
    # An explicit number of partitions keeps small tables with much work apart.
    tasks = parallelism(left.sparkSession)
    probes = _probes(left.where(in_reach).repartition(tasks, "form"), share).repartition(tasks, "segment")
    index = _index(right.repartition(tasks, "form"), share).repartition(tasks, "segment")
    moved = F.col("place") - F.col("start")
    near = ((F.abs(moved) <= F.col("at"))
            & (F.abs(moved - (F.col("lsize") - F.col("rsize"))) <= F.col("parts") - 1 - F.col("at")))
    differing = F.bit_count(F.col("llow").bitwiseXOR(F.col("rlow"))) + F.bit_count(F.col("lhigh").bitwiseXOR(F.col("rhigh")))
    few = differing <= _whole((F.col("lsize") + F.col("rsize")) * F.lit(share))
    pairs = probes.join(index, "segment").where(near & few)
    return pairs.select("lform", "rform").repartition(tasks, "lform", "rform").distinct()
