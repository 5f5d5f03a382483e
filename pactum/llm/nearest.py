"""Approximate nearest neighbours by largest inner product, from shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and ordered along a
Hilbert curve; each curve has its own projection and shift. Near vectors tend
to be near on some curve. Spark range-partitions every curve into blocks of
neighbouring keys, a query looks at the blocks around its own on every
curve, and the finds are merged and ranked by their exact inner products.

How many blocks that takes depends on the data: few where vectors cluster,
a large part of them where directions are random. It is measured on a
bounded sample of queries with known neighbours, to reach ``recall``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pactum.llm.ordering import in_order
from pactum.llm.storage import stored

CURVES = 2
DIMENSIONS, BITS = 6, 10
BLOCK_ROWS = 4096
QUERIES_PER_TASK = 4096
SAMPLE_QUERIES = 200
RECALL = 0.95


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of integer coordinates below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(n):
            flip = (x[i] & high) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> level & 1
    return key


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _placer(longest: float, seed: int):
    """Task function: each vector's key on every curve, as a row that is searched and as one that asks.

    One more dimension makes all searched vectors equally long, so the largest
    inner product is the smallest angle to a query, which has none of it.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            norms = np.linalg.norm(x, axis=1, keepdims=True)
            for asks in (False, True):
                rows = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False)) if asks else np.arange(len(x))
                unit = np.column_stack([x / norms, np.zeros(len(x))]) if asks else \
                    np.column_stack([x, np.sqrt(np.maximum(longest ** 2 - norms ** 2, 0))]) / longest
                for curve in range(CURVES if len(rows) else 0):
                    rng = np.random.default_rng([seed, curve])
                    flat = unit[rows] @ rng.normal(size=(unit.shape[1], DIMENSIONS)) + rng.uniform(0, 1, DIMENSIONS)
                    keys = hilbert_keys(((flat + 4.5) / 10 * (1 << BITS)).clip(0, (1 << BITS) - 1))
                    part = batch.select(["node", "ids", "vector"]).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), curve, np.int32)), pa.array(keys), pa.array(np.full(len(rows), asks)), *part.columns],
                        names=["curve", "key", "query", "node", "ids", "vector"])

    return place


_FOUND_TYPE = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))


def _best(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """The ``k`` best members of a block for each query: ``node`` and ``found`` (negative score, id)."""
    if not len(queries) or not len(members):
        return pa.table([pa.array([], pa.int64()), pa.array([], _FOUND_TYPE)], names=["node", "found"])
    asked, x, lists = _matrix(queries["vector"].combine_chunks()), _matrix(members["vector"].combine_chunks()), members["ids"].to_pylist()
    slack = 4 * x.shape[1] * np.finfo(x.dtype).eps * np.linalg.norm(x, axis=1).max()
    out = []
    for start in range(0, len(asked), 256):
        part = asked[start:start + 256]
        rough = part @ x.T
        take = min(len(x), k)
        last = np.partition(rough, len(x) - take, axis=1)[:, len(x) - take]
        # All that may tie with the last one: the rough scores are off by less than this.
        near = rough >= (last - slack * np.linalg.norm(part, axis=1))[:, None]
        for query, places in zip(part, map(np.flatnonzero, near)):
            # The exact scores don't depend on the other rows, so both curves find the same.
            scores = (query * x[places]).sum(1).tolist()
            found = sorted((-s, i) for s, p in zip(scores, places.tolist()) for i in lists[p])[:k]
            out.append([{"score": s, "vec_id": i} for s, i in found])
    return pa.table([queries["node"], pa.array(out, _FOUND_TYPE)],
                    names=["node", "found"])


# Blocks are numbered in key order; each curve's numbers are apart from the others' by this or more.
_CURVE_BLOCKS = 1 << 40
_FOUND = "node long, found array<struct<score: double, vec_id: long>>"


def _merged(found: DataFrame, k: int) -> DataFrame:
    return found.groupBy("node").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k).alias("found"))


def _search_blocks(queries: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Best members for ``queries`` (``block``, ``node``, ``vector``), block by block.

    A block with many queries is searched by several tasks, each with a copy
    of its members; one without queries is not moved at all.
    """
    visits = queries.groupBy("block").agg(F.ceil(F.count("*") / QUERIES_PER_TASK).alias("parts"))
    queries = queries.join(visits, "block").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    members = members.toDF(*members.columns).join(visits.toDF("block", "parts"), "block") \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    search = lambda asked, x: _best(asked, x, k)
    return _merged(queries.groupBy("block", "part").cogroup(members.groupBy("block", "part")).applyInArrow(search, _FOUND), k)


def _reach(curves: DataFrame, k: int, recall: float) -> int:
    """The number of blocks on either side of a query's own that hold ``recall`` of the sample's nearest neighbours."""
    asked = curves.where("query")
    sample = stored(asked.where("curve = 0").orderBy(F.xxhash64("node"), "node").limit(SAMPLE_QUERIES).select("node", "vector"), "nearest-sample")
    one = curves.where("NOT query AND curve = 0")
    last = one.agg(F.max("block")).first()[0] or 0
    everywhere = sample.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    exact = _search_blocks(everywhere, one, k).select("node", F.explode("found.vec_id").alias("id"))
    places = curves.where("NOT query").select("curve", "block", F.explode("ids").alias("id"))
    far = exact.join(places, "id").join(asked.select("node", "curve", F.col("block").alias("own")), ["node", "curve"]) \
        .groupBy("node", "id").agg(F.min(F.abs(F.col("block") - F.col("own"))).alias("far"))
    return int(far.agg(F.expr(f"percentile_disc({recall}) WITHIN GROUP (ORDER BY far)")).first()[0] or 0)


def nearest(vectors: DataFrame, is_query: str, k: int = 20, recall: float = RECALL, seed: int = 0) -> DataFrame:
    """The ``k`` nearest other rows for the rows of ``vectors`` (``vec_id``, ``embedding``) where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. Vectors that are
    null or zero, hold null or non-finite numbers, or have another length
    than most take no part, nor do rows without an id; repeated rows count once.

    Equal vectors are one entry with its ``k + 1`` smallest ids: more can't be
    among any row's ``k`` nearest, so any number of copies costs one search.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) "
        "AND exists(vector, x -> x <> 0)").withColumn("asks", F.expr(is_query))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (size.n if size else 0)).distinct()
    first = Window.partitionBy("vector").orderBy("vec_id")
    ids = rows.select("vector", "vec_id").withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1) \
        .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    entries = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("node"), F.max("asks").alias("asks")).join(ids, "vector"), "nearest-entries")
    longest = entries.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))).first()[0]
    keyed = entries.mapInArrow(_placer(float(longest or 1) ** 0.5, seed),
                               f"curve int, key long, query boolean, node long, ids array<long>, vector {entries.schema['vector'].dataType.simpleString()}")
    # Blocks are equal runs of places, however Spark cuts the order into partitions.
    curves = in_order(stored(keyed, "nearest-keys"), [F.col("curve"), F.col("key"), F.col("node"), F.col("query")], "nearest-curves") \
        .withColumn("block", F.col("curve") * _CURVE_BLOCKS + F.floor(F.col("place") / BLOCK_ROWS)).drop("place")
    reach = _reach(curves, k + 1, recall)
    around = F.explode(F.sequence(F.col("block") - reach, F.col("block") + reach))
    members = curves.where("NOT query")
    asked = curves.where("query").select("node", "vector", around.alias("block")) \
        .join(members.select("block").distinct(), "block")
    found = _search_blocks(asked, members, k + 1)
    own = rows.where("asks").select("vec_id", "vector").join(entries.select("vector", "node"), "vector").select(F.col("vec_id").alias("query_id"), "node")
    hits = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return own.join(found, "node").select("query_id", F.posexplode(hits).alias("place", "hit")) \
        .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.score")).alias("score"))
