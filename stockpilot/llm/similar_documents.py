"""Link documents whose sets of word n-grams overlap, and group them.

All n-grams have one global order, by hash.  That order is cut into
fragments, so a long set becomes several short lists; lists of the same
fragment are compared on their own and their overlaps summed per pair.

Only pairs that can link are compared.
1. Equal sets count once.
2. Two linked sets share several of their first n-grams.  A set of which too
   few first n-grams occur anywhere else drops out.
3. The sets that are left are ordered by how rare their n-grams are among
   them.  Linked sets share one of the rarest (prefix filter), so these form
   buckets of sets to compare.
4. Every set is compared with a centre: the set most like all others (by cosine) that it shares a
   bucket with, or that one's own centre.  This joins most copies of a text
   without comparing them with each other.
5. What is still in different groups of a bucket is compared pairwise if the
   sizes allow a link.  Two sets with one centre can overlap in what both
   share with it, and beyond that only in n-grams the centre lacks; so far
   copies are compared only if they have such n-grams in common, among the
   rarest of these (prefix filter again).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpilot.llm import arrays, hash_filter
from stockpilot.llm.components import components
from stockpilot.llm.scratch import written

FRAGMENTS = 8


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of `size` words of each text in ascending order, and
    how many each text has.  A shorter text is one n-gram as a whole; one
    without words has none."""
    data, offsets = arrays.text_bytes(texts)
    hashes, at = arrays.words(data, offsets, arrays.NOT_SPACE)
    words = np.diff(at)
    of_text = np.repeat(np.arange(len(words)), words)
    whole = arrays.within_text(at, size)
    text, grams = [of_text[:len(whole)][whole]], [arrays.ngrams(hashes, size)[whole]]
    for length in range(1, size):
        starts = at[:-1][words == length]
        if len(starts):
            text.append(np.flatnonzero(words == length))
            grams.append(arrays.ngrams(hashes, length)[starts])
    text, grams = np.concatenate(text), np.concatenate(grams)
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.bincount(text[new], minlength=len(words))


def _needed(n, percent: int):
    """Least overlap of a set of `n` with any set it links with."""
    return (percent * n + 99) // 100


def _scan_sets(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document the size of its set, a hash of the whole set and its
    first n-grams (a third, about).  These only serve as a filter, so half of
    their bits are enough."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            grams, n = shingle_sets(part.column("text"), size)
            begin = np.cumsum(n) - n
            total = np.concatenate([[np.uint64(0)], np.cumsum(arrays.mix(grams))])
            whole = arrays.mix(total[begin + n] - total[begin] + n.astype(np.uint64)).view(np.int64)
            first = np.where(n > 0, n - _needed(n, percent) + 1 + n // 10, 0)
            place = np.arange(len(grams)) - np.repeat(begin, n)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), pa.array(whole),
                 arrays.list_array(grams[place < np.repeat(first, n)].astype(np.uint32).view(np.int32), first, pa.int32())],
                names=["doc_id", "n", "whole", "first"])

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n long, whole long, first array<int>")


def _with_company(sets: DataFrame, percent: int, log2_bits: int) -> DataFrame:
    """The sets of which enough first n-grams occur in other documents."""
    again = sets.select(F.explode("first").alias("gram")).groupBy("gram").count().where("count > 1")
    held = sets.sparkSession.sparkContext.broadcast(hash_filter.build(again.select(F.col("gram").cast("long")), "gram", log2_bits))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, n = batch.column("first"), batch.column("n").to_numpy()
            lengths = np.diff(grams.offsets.to_numpy())
            passed = hash_filter.passes(held.value, grams.flatten().to_numpy().astype(np.int64))
            shared = np.bincount(np.repeat(np.arange(len(n)), lengths)[passed], minlength=len(n))
            yield batch.drop_columns(["first"]).filter(pa.array(shared >= 1 + _needed(n, percent) // 10))

    return sets.where("n > 0").mapInArrow(scan, sets.drop("first").schema)


def _full_sets(documents: DataFrame, chosen: DataFrame, size: int, log2_bits: int) -> DataFrame:
    """All n-grams of the chosen sets, from one document for each."""
    known = hash_filter.build(chosen.select(F.xxhash64("doc_id").alias("id")), "id", log2_bits)
    held, kind = documents.sparkSession.sparkContext.broadcast(known), documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(hash_filter.passes(held.value, batch.column("id").to_numpy())))
            for part in arrays.slices(iter([batch]), "text"):
                grams, n = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), arrays.list_array(grams.view(np.int64), n, pa.int64())],
                    names=["doc_id", "grams"])

    return (documents.select("doc_id", F.xxhash64("doc_id").alias("id"), "text")
            .mapInArrow(scan, f"doc_id {kind}, grams array<long>")
            .join(chosen, "doc_id").where(F.size("grams") == F.col("n")))


def _compared(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """For pairs (a, b) the number of n-grams in common, counted for each
    fragment and summed, and those that only `a` has."""
    one = parts.select(F.col("whole").alias("a"), F.col("n").alias("n_a"), F.col("fragments").alias("parts_a"))
    other = parts.select(F.col("whole").alias("b"), F.col("n").alias("n_b"), F.col("fragments").alias("parts_b"))
    overlaps = F.zip_with("parts_a", "parts_b", lambda x, y: F.size(F.array_intersect(x, y)))
    return pairs.join(one, "a").join(other, "b").select(
        "a", "b", "n_a", "n_b", F.aggregate(overlaps, F.lit(0), lambda total, n: total + n).alias("common"),
        F.flatten(F.zip_with("parts_a", "parts_b", F.array_except)).alias("beyond"))


def _enough(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether an overlap is large enough for a link."""
    return (100 + percent) * common >= percent * (n_a + n_b)


def _around_centres(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with one centre, in different components, that can
    link through n-grams the centre lacks.

    Both sets of a link have a least number of these in common, so one is
    among the rarest of each.  The smaller set's number is higher, as its
    partner is no smaller; so fewer of its n-grams are looked up."""
    holders, own = Window.partitionBy("centre", "gram"), Window.partitionBy("whole").orderBy("holders", "gram")
    beyond = (placed.select("whole", "n", "component", "centre", "common", F.size("beyond").alias("outside"),
                            F.explode("beyond").alias("gram"))
              .withColumn("holders", F.count("*").over(holders)).withColumn("place", F.row_number().over(own))
              .where("holders > 1"))

    def first(overlap: Column) -> Column:
        return F.col("place") <= F.col("outside") - (overlap - F.col("common")) + 1

    beyond = written(beyond.where(first(F.ceil(F.col("n") * percent / 100 - 1e-9)))
                     .withColumn("smaller", first(F.ceil(F.col("n") * 2 * percent / (100 + percent) - 1e-9))), "beyond-centres")
    a, b = beyond.where("smaller").alias("a"), beyond.alias("b")
    most = F.least("a.common", "b.common") + F.least("a.outside", "b.outside")
    return (a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.centre") == F.col("b.centre"))
                   & (F.col("a.component") != F.col("b.component"))
                   & (F.struct("a.n", "a.whole") < F.struct("b.n", "b.whole"))
                   & _enough(most, F.col("a.n"), F.col("b.n"), percent))
            .select(F.col("a.whole").alias("a"), F.col("b.whole").alias("b")).distinct())


def groups(documents: DataFrame, size: int = 5, percent: int = 80, log2_bits: int = 27) -> DataFrame:
    """Group `documents` (doc_id, text) by links: two texts link if
    100 * shared n-grams >= percent * all n-grams of both.

    Returns doc_id, n_shingles (size of the set) and component_id (least
    doc_id that can be reached over links, itself included).  Null, empty and
    blank texts have an empty set and link with nothing.  Every row counts as
    a document; rows that repeat a doc_id must repeat its text.  The filters'
    size in bits doesn't change the result.
    """
    sets = written(_scan_sets(documents, size, percent), "shingle-sets")
    different = written(sets.where("n > 0").groupBy("whole").agg(F.min("doc_id").alias("doc_id")), "different-sets")
    chosen = written(_with_company(sets, percent, log2_bits).join(different, ["whole", "doc_id"], "left_semi")
                     .select("whole", "doc_id", "n").distinct().withColumn("number", F.monotonically_increasing_id()), "chosen-sets")
    # From here on a set goes by its number, which takes less room than a hash wherever it is shuffled.
    full = written(_full_sets(documents, chosen, size, log2_bits)
                   .select(F.col("number").alias("whole"), "n", "grams"), "full-sets")
    # Only rows that repeat a doc_id give a set twice; without them the long lists needn't be shuffled.
    if full.count() > full.select("whole").distinct().count():
        full = written(full.dropDuplicates(["whole"]), "full-sets")

    # A window counts the sets of an n-gram in the one shuffle that also brings them together.
    grams = (full.select("whole", "n", F.explode("grams").alias("gram"))
             .withColumn("count", F.count("*").over(Window.partitionBy("gram"))).where("count > 1"))
    needed = F.floor((F.col("n") * percent + 99) / 100).cast("int")
    shared = written(
        grams.groupBy("whole", "n")
        .agg(F.array_sort(F.collect_list(F.struct("count", "gram"))).alias("grams"), (F.sum("count") / F.sqrt("n")).alias("typical"))
        .withColumn("shared", F.size("grams")).where(F.col("shared") >= needed), "shared-shingles")
    parts = shared.select("whole", "n", F.transform(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1)), lambda fragment: F.filter(
        F.col("grams.gram"), lambda gram: F.pmod(gram, F.lit(FRAGMENTS)) == fragment)).alias("fragments"))
    buckets = written(
        shared.select("whole", "n", "shared", "typical",
                      F.explode(F.slice(F.col("grams.gram"), F.lit(1), F.col("shared") - needed + 1)).alias("gram")),
        "shingle-buckets")

    centre = buckets.groupBy("gram").agg(F.max(F.struct("typical", "whole")).alias("centre"))
    first = (buckets.join(centre, "gram").where(F.col("whole") != F.col("centre.whole"))
             .groupBy(F.col("whole").alias("a")).agg(F.max("centre").alias("centre"))
             .select("a", F.col("centre.whole").alias("b")))
    for _ in range(2):
        first = written(first, "centres")
        onward = first.select(F.col("a").alias("b"), F.col("b").alias("next"))
        first = first.join(onward, "b", "left").select("a", F.coalesce("next", "b").alias("b"))
    compared = written(_compared(first, parts), "compared-with-centre")
    links = compared.where(_enough(F.col("common"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")

    near = compared.select(F.col("a").alias("whole"), F.col("b").alias("centre"), "common", "beyond")
    placed = written(
        shared.select("whole", "n", "shared").join(components(links), F.col("whole") == F.col("node"), "left")
        .join(near, "whole", "left")
        .select("whole", "n", "shared", F.coalesce("component", "whole").alias("component"), "beyond",
                F.coalesce("centre", "whole").alias("centre"), F.coalesce("common", "n").alias("common")), "placed-sets")
    open_buckets = buckets.select("gram", "whole").join(placed.drop("beyond"), "whole")
    mixed = open_buckets.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_buckets = written(open_buckets.join(mixed.where("low < high").select("gram"), "gram", "left_semi"), "open-buckets")

    def least(name: str) -> Column:
        return F.least(F.col(f"a.{name}"), F.col(f"b.{name}"))

    apart = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.component") < F.col("b.component"))
    together, sizes = F.col("a.centre") == F.col("b.centre"), (F.col("a.n"), F.col("b.n"), percent)
    pair = F.col("a.whole").alias("a"), F.col("b.whole").alias("b")
    direct = (open_buckets.alias("a").join(open_buckets.alias("b"), apart & _enough(least("shared"), *sizes)
                                           & (~together | _enough(least("common"), *sizes))).select(*pair))
    rest = _compared(written(direct.unionAll(_around_centres(placed, percent)).distinct(), "open-pairs"), parts)
    links = links.unionAll(rest.where(_enough(F.col("common"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))

    linked = (components(links).join(chosen, F.col("number") == F.col("node"))
              .select("whole", "doc_id", "component"))
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = linked.join(least, "component").select("whole", "component_id")
    named = different.join(linked, "whole", "left").select("whole", F.coalesce("component_id", "doc_id").alias("component_id"))
    own = F.col("n").alias("n_shingles")
    return (sets.where("n > 0").join(named, "whole").select("doc_id", own, "component_id")
            .unionAll(sets.where("n = 0").select("doc_id", own, F.col("doc_id").alias("component_id"))))
