"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A text is a bag of five-word shingles; two texts are near copies when their
weighted Jaccard similarity (shared shingles over all, both with repeats) is
0.8 or more.

**Signatures.** A shingle that occurs ``w`` times owns the weight range
``(0, w]``, cut at powers of two. Over each piece of it runs a Poisson process
whose points are drawn from the shingle's hash alone, each with a time, a
register and a weight level; points above the shingle's own weight don't
count. A register keeps the earliest time. The same point is earliest in two
texts with a probability equal to their weighted Jaccard similarity. A text
needs only the points before the time at which its last register fills, so
long texts cost little more than one draw per shingle.

**Search.** Each text is one node, however many copies it has. Texts that
agree on all registers of a band share a bucket. In every bucket the best
connected text is the hub that all others are compared with, so groups of any
size cost one comparison per member. Buckets that still hold several classes
are searched in full, in blocks of bounded size: members of different classes
whose signatures look alike are compared, the most alike first, until they
are linked or none is left. Every link is confirmed on the texts' shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactum.llm.arrays import slices
from pactum.llm.columns import unused
from pactum.llm.components import components
from pactum.llm.shingles import WORDS, mixed, shingle_hashes, word_hashes
from pactum.llm.storage import stored

SIMILARITY = 0.8
BANDS, ROWS = 20, 4
REGISTERS = BANDS * ROWS
# Estimates from 80 registers scatter by 0.045 at a similarity of 0.8.
LOOKS_ALIKE = 0.62
# Members of one bucket that a task compares with each other.
BLOCK = 2048

# Bits of the filter for texts that share a bucket: one megabyte.
FILTER_BITS = 1 << 23

_BAND_COLUMNS = [f"band{i}" for i in range(BANDS)]
# A text's digest, its number of words, and a number per band.
SIGNATURE = ["text1", "text2", "n_words", *_BAND_COLUMNS]
_HASH_BITS = np.uint64(44)


def _bags(keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, shingle and weight of each different shingle of each text."""
    owner = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    packed = np.sort((owner << _HASH_BITS) | (keys >> (np.uint64(64) - _HASH_BITS)))
    first = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else np.zeros(0, np.int64)
    weights = np.diff(np.append(first, len(packed)))
    packed = packed[first]
    return (packed >> _HASH_BITS).astype(np.int64), packed & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), weights


def signatures(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The BagMinHash registers (earliest times) of each text; infinite for texts without shingles."""
    n = len(starts) - 1
    registers = np.full(n * REGISTERS, np.inf)
    text, shingle, weight = _bags(keys, starts)
    total = np.bincount(text, weight, n)
    # Pieces (0, 1], (1, 2], (2, 4], (4, 8], ... as far as the weight reaches.
    pieces = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    row = np.repeat(np.arange(len(text)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    text, weight = text[row], weight[row]
    seed = mixed(shingle[row] + (piece.astype(np.uint64) << np.uint64(56)))
    floor = np.where(piece == 0, 0, 1 << np.maximum(piece - 1, 0))
    width = np.maximum(floor, 1)
    limit = (np.log(REGISTERS) + 5) / np.maximum(total, 1)
    todo = np.ones(n, bool)
    while todo.any():
        live = np.flatnonzero(todo[text])
        at, state, draws = np.zeros(len(live)), seed[live], 0
        while len(live):
            state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
            at = at - np.log1p((state >> np.uint64(11)) * -(2.0 ** -53)) / (REGISTERS * width[live])
            near = at < limit[text[live]]
            live, at, state, draws = live[near], at[near], state[near], draws + 1
            spot = mixed(state ^ np.uint64(0xD1B54A32D192ED03))
            level = floor[live] + 1 + ((spot >> np.uint64(32)) * width[live].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            counts = level <= weight[live]
            np.minimum.at(registers, text[live][counts] * REGISTERS + (spot[counts] % np.uint64(REGISTERS)).astype(np.int64),
                          at[counts])
        # Redo, with more time, the few texts of which a register is still empty.
        todo = np.isinf(registers.reshape(n, -1)).any(1) & (total > 0)
        limit[todo] *= 2
    return registers.reshape(n, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Sixteen bits of each register, packed to one number per band."""
    lanes = (mixed(registers.view(np.uint64)) >> np.uint64(48)).astype("<u2")
    return np.ascontiguousarray(lanes).view("<i8")


def sign(words: np.ndarray, starts: np.ndarray) -> list[pa.Array]:
    """The ``SIGNATURE`` columns of each text, given its hashed words."""
    bands = band_keys(signatures(*shingle_hashes(words, starts)))
    data, bounds = words.tobytes(), (starts * 8).tolist()
    digests = np.frombuffer(b"".join(
        hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(bounds, bounds[1:])), "<i8").reshape(-1, 2)
    return [pa.array(np.ascontiguousarray(c)) for c in (*digests.T, np.diff(starts), *bands.T)]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=8 << 20):
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *sign(*word_hashes(batch.column("text")))],
                                         names=["doc_id", "row_key", *SIGNATURE])


def bags(keys: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Each text's bag as a sorted set of 32-bit numbers: a repeated shingle has one for every occurrence."""
    out = []
    for a, b in zip(starts, starts[1:]):
        own = np.sort(keys[a:b])
        new = np.concatenate([[True], own[1:] != own[:-1]]) if len(own) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        occurrence = np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own))))
        out.append(np.unique((mixed(own + occurrence.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)))
    return out


def _bodies(wanted: np.ndarray):
    """Task function: the bags of the texts whose place in the filter ``wanted`` is set."""

    packed = np.packbits(wanted)

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there = np.unpackbits(packed).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(there[batch.column("place").to_numpy()]))
            for part in slices([batch], max_bytes=8 << 20):
                found = bags(*shingle_hashes(*word_hashes(part.column("text"))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array([x.tobytes() for x in found], pa.binary())], names=["node", "body"])

    return bodies


def _bodies_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The bags of the ``texts`` (``node``, ``text``) whose node is among ``nodes``.

    A filter of fixed size, one bit per hashed node, keeps most other texts
    from being read further; the join then removes what it let through. The
    more nodes there are, the more texts pass it, up to all.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    blocks = nodes.groupBy(F.bitmap_bucket_number(place + 1).alias("block")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits")).collect()
    wanted = np.zeros((FILTER_BITS >> 15, 1 << 15), bool)
    for row in blocks:
        wanted[row.block - 1] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
    return texts.select("node", "text", place.alias("place")) \
        .mapInArrow(_bodies(wanted.ravel()), "node long, body binary").join(nodes, "node", "left_semi")


def bag_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags; empty bags equal each other."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared / (len(both) - shared) if len(both) else 1.0


def _body(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint32)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [bag_similarity(_body(x), _body(y)) >= SIMILARITY for x, y in zip(batch.column(2), batch.column(3), strict=True)]
        yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))


def _links(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose ``bodies`` (``node``, ``body``) are near copies."""
    return pairs.distinct().join(bodies.selectExpr("node AS a", "body AS body_a"), "a") \
        .join(bodies.selectExpr("node AS b", "body AS body_b"), "b") \
        .select("a", "b", "body_a", "body_b").mapInArrow(_confirm, "a long, b long")


def _similar_size(a: Column, b: Column) -> Column:
    """Whether two texts' numbers of shingles allow the similarity; texts of under five words have one."""
    a, b = F.greatest(a - WORDS + 1, F.lit(1)), F.greatest(b - WORDS + 1, F.lit(1))
    return F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def _with_hubs(members: DataFrame) -> DataFrame:
    """Each member of a shared bucket with the bucket's best connected member."""
    sizes = members.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, ["band", "key"]), "near-members")
    degree = members.groupBy("node").agg(F.sum("size").alias("degree"))
    ranked = members.join(degree, "node")
    hubs = ranked.groupBy("band", "key").agg(F.max(F.struct("degree", "node", "n_words")).alias("hub")) \
        .select("band", "key", F.col("hub.node").alias("hub"), F.col("hub.n_words").alias("hub_words"))
    return members.join(hubs, ["band", "key"])


def _link_classes(members: pa.Table) -> pa.Table:
    """Group function: links that join the classes of one block pair of a bucket as far as its members are near copies."""
    lanes = np.stack([members[c].to_numpy() for c in _BAND_COLUMNS], 1).view(np.uint16)
    bodies = [_body(x) for x in members["body"]]
    node, sizes = members["node"].to_numpy(), np.array([len(x) for x in bodies])
    _, own, counts = np.unique(members["component"].to_numpy(), return_inverse=True, return_counts=True)
    links = []
    # Pairs across classes have a side outside of the largest class.
    for i in np.flatnonzero(own != counts.argmax()).tolist():
        maybe = np.flatnonzero((own != own[i]) & (np.minimum(sizes, sizes[i]) >= SIMILARITY * np.maximum(sizes, sizes[i])))
        alike = (lanes[maybe] == lanes[i]).mean(1)
        for j in maybe[np.argsort(-alike, kind="stable")][:np.count_nonzero(alike >= LOOKS_ALIKE)].tolist():
            if own[j] != own[i] and bag_similarity(bodies[i], bodies[j]) >= SIMILARITY:
                links.append((int(node[i]), int(node[j])))
                own[own == own[j]] = own[i]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _blocks(members: DataFrame) -> DataFrame:
    """Buckets that hold several classes, dealt out so that every two members meet in a block of bounded size.

    Buckets of several bands that hold the same texts count once.
    """
    buckets = members.groupBy("band", "key").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("size"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("content")).where("least < most") \
        .groupBy("size", "content").agg(F.min(F.struct("band", "key")).alias("bucket")) \
        .select("bucket.*", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return members.join(buckets, ["band", "key"]).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("band", "key", "node", "component", F.least("own", "other").alias("block1"),
                F.greatest("own", "other").alias("block2"))


def _labelled(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


def linked_texts(signed: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which different texts are near copies of each other.

    ``signed`` holds the ``row_key``, ``doc_id`` and ``SIGNATURE`` of every
    row, ``rows`` its ``row_key`` and ``text``. Returns the texts (``text1``,
    ``text2``, their ``node`` and ``first`` row), and the ``component`` of
    each ``node`` that has near copies.
    """
    # One node per text, named by one of its rows: it stands for all exact copies.
    texts = stored(signed.groupBy("text1", "text2").agg(
        F.min("row_key").alias("node"), F.min(F.struct("doc_id", "row_key")).alias("first"),
        *(F.first(c).alias(c) for c in ("n_words", *_BAND_COLUMNS))), "near-texts")
    members = texts.where("n_words > 0").select(
        "node", "n_words", F.posexplode(F.array(*_BAND_COLUMNS)).alias("band", "key"))
    members = stored(_with_hubs(members), "near-hubs")
    bodies = stored(_bodies_of(members.select("node").distinct(), rows.withColumnRenamed("row_key", "node")), "near-bodies")
    to_hub = members.where((F.col("node") != F.col("hub")) & _similar_size(F.col("n_words"), F.col("hub_words")))
    links = stored(_links(to_hub.select(F.col("node").alias("a"), F.col("hub").alias("b")), bodies), "near-links")
    blocks = _blocks(_labelled(members.select("band", "key", "node"), components(links)))
    more = blocks.join(texts.select("node", *_BAND_COLUMNS), "node").join(bodies, "node") \
        .groupBy("band", "key", "block1", "block2").applyInArrow(_link_classes, "a long, b long")
    labels = components(links.union(more))
    return texts.select("text1", "text2", "node", "first"), \
        labels.union(labels.select(F.col("component").alias("node"), "component").distinct())


def row_key() -> Column:
    """A hash that tells apart rows of different id or text; equal rows share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``row_key`` of each row that has an id, with those of the ``first`` row of its class."""
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    longs = ", ".join(f"{c} long" for c in SIGNATURE)
    signed = stored(rows.mapInArrow(_sign, f"doc_id long, row_key long, {longs}"), "near-signed")
    texts, components_ = linked_texts(signed, rows.select("row_key", "text"))
    linked = components_.join(texts.select("node", "first"), "node")
    firsts = linked.groupBy("component").agg(F.min("first").alias("class_first"))
    linked = linked.join(firsts, "component").select("node", "class_first")
    return signed.select("doc_id", "row_key", "text1", "text2").join(texts, ["text1", "text2"]).join(linked, "node", "left") \
        .select("doc_id", "row_key", F.coalesce("class_first", "first").alias("first"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id`` and ``class_id``, the smallest id in the class. Null
    texts count as empty, and texts without words are copies of each other.
    A row that repeats an id gets the class of its own text; a row without an
    id gets a null class.
    """
    return _classes(docs).select("doc_id", F.col("first.doc_id").alias("class_id")) \
        .union(docs.where("doc_id IS NULL").select(F.lit(None).cast("long"), F.lit(None).cast("long")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest id.

    Rows without an id stay. Of rows that repeat an id and text, one stays.
    """
    key = unused(docs, "key")
    kept = stored(_classes(docs).where("row_key = first.row_key").select(F.col("row_key").alias(key)).distinct(), "near-kept")
    named = docs.where("doc_id IS NOT NULL").withColumn(key, row_key()).join(kept, key, "left_semi").dropDuplicates([key])
    return named.select(*docs.columns).union(docs.where("doc_id IS NULL"))
