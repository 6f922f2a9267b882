"""Clusters of vectors with 64 whole-number components, by exact distances.

Each bit of the 64 components is one plane of a vector, packed into one
64-bit number.  The dot product of two vectors is then a weighted sum of the
bits that their planes share: AND, count the bits, shift.  The top plane
holds the signs and counts as negative.  All distances and sums are exact
whole numbers, so the clusters are the same however the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpilot.llm.scratch import written

COMPONENTS = 64

#: Components must stay below this for squared distances to fit 64 bits.
LARGEST = 1 << 27

_PLACES = np.arange(COMPONENTS)


def pack(values: np.ndarray) -> np.ndarray:
    """Planes of each row of whole numbers, lowest bit first, as few as the
    largest number needs."""
    bits = int(max(abs(values.min(initial=0) + 1), values.max(initial=0))).bit_length() + 1
    planes = np.empty((len(values), bits), dtype=np.uint64)
    for bit in range(bits):
        planes[:, bit] = np.packbits((values >> bit & 1).astype(bool), axis=1, bitorder="little").view("<u8")[:, 0]
    return planes


def widen(planes: np.ndarray, bits: int) -> np.ndarray:
    """The same numbers with more planes, which repeat the signs."""
    return np.concatenate([planes, np.repeat(planes[:, -1:], bits - planes.shape[1], axis=1)], axis=1)


def weights(bits: int) -> np.ndarray:
    weight = np.int64(1) << np.arange(bits, dtype=np.int64)
    weight[-1] = -weight[-1]
    return weight


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot product of every row of `a` with every row of `b`."""
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, left in enumerate(weights(a.shape[1])):
        for j, right in enumerate(weights(b.shape[1])):
            total += np.bitwise_count(a[:, i, None] & b[None, :, j]) * (left * right)
    return total


def squared_lengths(planes: np.ndarray) -> np.ndarray:
    total = np.zeros(len(planes), dtype=np.int64)
    for i, left in enumerate(weights(planes.shape[1])):
        for j, right in enumerate(weights(planes.shape[1])):
            total += np.bitwise_count(planes[:, i] & planes[:, j]) * (left * right)
    return total


def nearest(planes: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre of each row, the first of equals, and
    the squared distance to it."""
    packed = pack(centres)
    apart = squared_lengths(packed) - 2 * dot_products(planes, packed)
    chosen = apart.argmin(axis=1)
    return chosen, apart[np.arange(len(planes)), chosen] + squared_lengths(planes)


def cluster_sums(planes: np.ndarray, chosen: np.ndarray, clusters: int) -> np.ndarray:
    """Sum of each component over the rows of each cluster."""
    member = (chosen == np.arange(clusters)[:, None]).astype(np.float32)
    total = np.zeros((clusters, COMPONENTS), dtype=np.int64)
    for bit, weight in enumerate(weights(planes.shape[1])):
        ones = np.unpackbits(np.ascontiguousarray(planes[:, bit, None]).view(np.uint8), axis=1, bitorder="little")
        total += (member @ ones.astype(np.float32)).astype(np.int64) * weight
    return total


def _plane_array(column: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values, bits = column.flatten().to_numpy().view(np.uint64), int(lengths.max(initial=1))
    if (lengths == bits).all():
        return values.reshape(-1, bits)
    rows = np.split(values, np.cumsum(lengths)[:-1])
    return np.concatenate([widen(row[None], bits) for row in rows])


def to_planes(vectors: DataFrame, scale: int) -> DataFrame:
    """`id` and the planes of floor(scale * component).  Vectors take part if
    they have exactly 64 components, none null, not finite or so large that
    distances would not fit 64 bits."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("vector")), COMPONENTS), False))
            exact = batch.column("vector").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            with np.errstate(over="ignore", invalid="ignore"):
                whole = np.floor(exact.reshape(-1, COMPONENTS) * scale)
                usable = (np.abs(whole) < LARGEST).all(axis=1)
            planes = pack(whole[usable].astype(np.int64))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(planes.view(np.int64).ravel()), planes.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(usable)), lists.cast(pa.list_(pa.int64()))],
                                             names=["id", "planes"])

    schema = T.StructType([vectors.schema["id"], T.StructField("planes", T.ArrayType(T.LongType()))])
    return vectors.select("id", "vector").mapInArrow(scan, schema)


def _moved(planes: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Centres moved to the mean of their vectors, rounded down; centres
    without vectors stay.  Each task adds up its own vectors, so the sums
    that are shuffled and collected don't grow with the table."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), COMPONENTS), dtype=np.int64)
        counts = np.zeros(len(centres), dtype=np.int64)
        for batch in batches:
            if len(batch):
                rows = _plane_array(batch.column("planes"))
                chosen, _ = nearest(rows, centres)
                sums += cluster_sums(rows, chosen, len(centres))
                counts += np.bincount(chosen, minlength=len(centres))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(centres)), COMPONENTS)), pa.array(np.tile(_PLACES, len(centres))),
             pa.array(np.repeat(counts, COMPONENTS)), pa.array(sums.ravel())], names=["cluster", "place", "n", "total"])

    sums = (planes.select("planes").mapInArrow(scan, "cluster long, place long, n long, total long")
            .groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    moved = centres.copy()
    for row in sums.where("n > 0").collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return moved


def first_centres(planes: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = planes.orderBy(digest, "planes").limit(count).collect()
    found = np.zeros((len(rows), COMPONENTS), dtype=np.int64)
    for i, row in enumerate(rows):
        for plane, weight in zip(row["planes"], weights(len(row["planes"])), strict=True):
            found[i] += (np.uint64(plane % (1 << 64)) >> _PLACES.astype(np.uint64) & np.uint64(1)).astype(np.int64) * weight
    return found


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign the vectors of a table (`id`, `vector`) to the nearest of some
    centres, which moved to the mean of their vectors in each round.

    Returns `id`, `cluster`, `distance` (squared, to the centre), the sums of
    the distances over the cluster (`cluster_inertia`) and over all vectors
    (`inertia`), and the `centre` itself.  Components count as
    floor(scale * component).  Vectors that `to_planes` leaves out have no
    row; an empty table gives no rows, and with fewer vectors than `clusters`
    each starts as a centre.  Repeated rows each count.
    """
    planes = written(to_planes(vectors, scale), "vector-planes")
    centres = first_centres(planes, clusters, seed)
    if not len(centres):
        centres = np.zeros((1, COMPONENTS), dtype=np.int64)
    for _ in range(rounds):
        centres = _moved(planes, centres)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                chosen, apart = nearest(_plane_array(batch.column("planes")), centres)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(chosen.astype(np.int32)), pa.array(apart)],
                                                 names=["id", "cluster", "distance"])

    schema = T.StructType([vectors.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    found = written(planes.mapInArrow(scan, schema), "vector-clusters")
    inertia = {row["cluster"]: int(row["total"]) for row in
               found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = found.sparkSession.createDataFrame(
        [(i, total, sum(inertia.values()), centres[i].tolist()) for i, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centre array<long>")
    return found.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centre")
