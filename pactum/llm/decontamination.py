"""Benchmark passages inside training documents, found by SimHash windows.

For every benchmark item, windows of the item's own length slide over the
documents word by word. A window and an item have a 64-bit SimHash of their
five-word shingles; those within ``RADIUS`` bits are candidates. The
fingerprint is cut into four blocks: if all four differed in more than a
quarter of the radius, the sum would exceed it, so a table per block of all
values that near to an item's block misses nothing within the radius.
Candidates are confirmed by the weighted Jaccard similarity of their shingles.

A similarity of 0.8 leaves an angle between two bags of shingles whose cosine
is 8/9 or more, whatever their sizes. Each bit then differs with a chance of at
most 0.151, so 10 bits do on average, and more than ``RADIUS`` in about one
window of 200,000.

A similarity above zero needs a common shingle, so only windows around
shingles that the benchmark holds are fingerprinted. An item of fewer than
five words is a single shingle, and found where its words stand in a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactum.llm.arrays import slices
from pactum.llm.columns import unused
from pactum.llm.shingles import WORDS, mixed, shingle_hashes, word_hashes
from pactum.llm.storage import stored

SIMILARITY = 0.8
RADIUS = 23
BLOCKS, BLOCK_BITS = 4, 16
# Benchmark words that are searched in one pass over the documents.
WORDS_PER_PASS = 2_000_000
# Words of a document whose windows are fingerprinted at once.
PIECE = 1 << 15

SCHEMA = "doc_id long, row_key long, item_id long, similarity double, start_word long, n_words long"
_POPCOUNT = np.array([i.bit_count() for i in range(1 << BLOCK_BITS)], np.uint8)


def _votes(keys: np.ndarray) -> np.ndarray:
    """One vote for or against each fingerprint bit per shingle."""
    bits = np.unpackbits(mixed(keys).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def fingerprints(votes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of each window of ``size`` shingles, as its four blocks."""
    total = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(votes, 0, dtype=np.int32)])
    return np.packbits(total[starts + size] > total[starts], axis=1).view(np.uint16)


def bag_similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared shingles over all, both with repeats."""
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


def _window_starts(places: np.ndarray, size: int, last: int) -> Iterator[np.ndarray]:
    """Starts up to ``last`` of all windows of ``size`` shingles that hold one of ``places``, in order and in pieces."""
    done = 0
    for part in np.split(places, np.flatnonzero(np.diff(places // PIECE)) + 1):
        low, high = max(int(part[0]) - size + 1, done), min(int(part[-1]), last) + 1
        if low < high:
            opened = np.bincount(np.maximum(part - size + 1, low) - low, minlength=high - low)[:high - low]
            closed = np.bincount(np.maximum(part + 1, low) - low, minlength=high - low)[:high - low]
            yield low + np.flatnonzero(np.cumsum(opened - closed))
            done = high


class BenchmarkIndex:
    """The items of one pass: their shingles, and per item length the fingerprint blocks."""

    def __init__(self, items: pd.DataFrame):
        words, starts = word_hashes(pa.array(items["text"], pa.string()))
        keys, bounds = shingle_hashes(words, starts)
        self.ids, self.sizes = items["item_id"].to_numpy(), np.diff(starts)
        self.bags = [Counter(keys[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
        owner = np.repeat(np.arange(len(items)), np.diff(bounds))
        long_enough = self.sizes[owner] >= WORDS
        order = np.argsort(keys[long_enough], kind="stable")
        self.keys, self.owner = keys[long_enough][order], owner[long_enough][order]
        self.seen = np.zeros(1 << 24, bool)
        self.seen[self.keys >> np.uint64(40)] = True
        self.by_size = {}
        values = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
        for size in np.unique(self.sizes[self.sizes >= WORDS]).tolist():
            own = np.flatnonzero(self.sizes == size)
            prints = np.concatenate([fingerprints(_votes(keys[bounds[i]:bounds[i + 1]]), np.zeros(1, int), size - WORDS + 1) for i in own])
            near = np.zeros((BLOCKS, 1 << BLOCK_BITS), bool)
            for k in range(BLOCKS):
                for block in np.unique(prints[:, k]):
                    near[k] |= _POPCOUNT[values ^ block] <= RADIUS // BLOCKS
            self.by_size[size] = own, prints, np.packbits(near, axis=1)
        # Short items by their number of words and the hash of these.
        self.short: dict[int, dict[int, list[int]]] = {}
        for i in np.flatnonzero((self.sizes > 0) & (self.sizes < WORDS)).tolist():
            size = int(self.sizes[i])
            key = int(shingle_hashes(words[starts[i]:starts[i + 1]], np.array([0, size]), size)[0][0])
            self.short.setdefault(size, {}).setdefault(key, []).append(int(self.ids[i]))

    def shared(self, keys: np.ndarray) -> np.ndarray:
        """The places of ``keys`` that are shingles of an item."""
        maybe = np.flatnonzero(self.seen[keys >> np.uint64(40)])
        at = np.searchsorted(self.keys, keys[maybe])
        return maybe[self.keys[np.minimum(at, len(self.keys) - 1)] == keys[maybe]] if len(self.keys) else maybe[:0]

    def near(self, size: int, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Window and item of each pair of that size whose fingerprints differ in at most ``RADIUS`` bits."""
        own, of_items, table = self.by_size[size]
        hit = np.zeros(len(prints), bool)
        for k in range(BLOCKS):
            value = prints[:, k]
            hit |= (table[k][value >> 3] >> (7 - (value & 7)) & 1).astype(bool)
        hit = np.flatnonzero(hit)
        step = max(1, (1 << 20) // len(own))
        for part in (hit[i:i + step] for i in range(0, len(hit), step)):
            distance = _POPCOUNT[prints[part][:, None] ^ of_items].sum(2)
            w, i = np.nonzero(distance <= RADIUS)
            yield from zip(part[w].tolist(), own[i].tolist())

    def search_short(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """Text, item, similarity, start and length of the first place of each item of fewer than five words."""
        for size, items in self.short.items():
            keys, bounds = shingle_hashes(words, starts, size)
            at = np.flatnonzero(np.isin(keys, np.array(list(items), np.uint64)))
            owner = np.searchsorted(bounds, at, "right") - 1
            at, owner = (x[np.diff(starts)[owner] >= size] for x in (at, owner))
            firsts = np.unique(np.stack([owner.astype(np.uint64), keys[at]]), axis=1, return_index=True)[1]
            for d, place in zip(owner[firsts].tolist(), at[firsts].tolist()):
                yield from ((d, item, 1.0, place - int(bounds[d]), size) for item in items[int(keys[place])])

    def search(self, words: np.ndarray, keys: np.ndarray, hits: np.ndarray) -> Iterable[tuple[int, float, int, int]]:
        """Item, similarity, start and length of the best window of each item in one document.

        ``hits`` are the places of ``keys``, the document's shingles, that items share.
        """
        first, last = (np.searchsorted(self.keys, keys[hits], side) for side in ("left", "right"))
        wanted: dict[int, list[int]] = {}
        for at, a, b in zip(hits.tolist(), first.tolist(), last.tolist()):
            for size in set(self.sizes[self.owner[a:b]].tolist()):
                wanted.setdefault(size, []).append(at)
        best: dict[int, tuple[float, int, int]] = {}
        for size, places in wanted.items():
            length = min(size, len(words))
            n = length - WORDS + 1
            for starts in _window_starts(np.unique(places), n, len(keys) - n):
                for run in np.split(starts, np.flatnonzero(np.diff(starts) > n) + 1):
                    votes = _votes(keys[run[0]:run[-1] + n])
                    for w, item in self.near(size, fingerprints(votes, run - run[0], n)):
                        # Windows come in order, so none after an equal one is better.
                        if item in best and best[item][0] == 1:
                            continue
                        start = int(run[w])
                        similarity = bag_similarity(self.bags[item], Counter(keys[start:start + n].tolist()))
                        if similarity >= SIMILARITY and (item not in best or similarity > best[item][0]):
                            best[item] = similarity, start, length
        return ((int(self.ids[i]), *found) for i, found in sorted(best.items()))


def _passes(benchmark: DataFrame) -> Iterator[pd.DataFrame]:
    """The benchmark's items in parts of a bounded number of words."""
    rows, total = [], 0
    for row in benchmark.selectExpr("CAST(item_id AS LONG) AS item_id", "text") \
            .where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        rows.append(row)
        total += len(row.text.split())
        if total >= WORDS_PER_PASS:
            yield pd.DataFrame(rows, columns=["item_id", "text"])
            rows, total = [], 0
    yield pd.DataFrame(rows, columns=["item_id", "text"])


def _search(index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in slices(batches, max_bytes=8 << 20):
            words, starts = word_hashes(batch.column(2))
            keys, bounds = shingle_hashes(words, starts)
            hits = items.shared(keys)
            owner = np.searchsorted(bounds, hits, "right") - 1
            rows = list(items.search_short(words, starts))
            for d in np.unique(owner).tolist():
                own = words[starts[d]:starts[d + 1]]
                if len(own) >= WORDS:
                    rows += [(d, *found) for found in items.search(
                        own, keys[bounds[d]:bounds[d + 1]], hits[owner == d] - bounds[d])]
            if rows:
                d, item, similarity, start, length = zip(*rows, strict=True)
                docs = batch.select([0, 1]).take(pa.array(d))
                yield pa.RecordBatch.from_arrays([*docs.columns, pa.array(item), pa.array(similarity), pa.array(start), pa.array(length)],
                                                 names=["doc_id", "row_key", "item_id", "similarity", "start_word", "n_words"])

    return search


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row_key"), "text")
    found = None
    for items in _passes(benchmark):
        index = spark.sparkContext.broadcast(BenchmarkIndex(items))
        part = stored(docs.mapInArrow(_search(index), SCHEMA), "benchmark-leaks")
        index.unpersist()
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item (``item_id``, ``text``) that a document (``doc_id``, ``text``) contains.

    One row per document and item with the best matching window: its
    similarity, first word and length. Documents are read once for every two
    million words of benchmark and are never shuffled. Null and empty texts and
    items match nothing; rows that repeat an id are reported each.
    """
    return _leaks(docs, benchmark).drop("row_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    doc_id, key = unused(docs, "leak_doc_id"), unused(docs, "leak_key")
    leaks = _leaks(docs, benchmark).select(F.col("doc_id").alias(doc_id), F.col("row_key").alias(key)).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col(doc_id)) & F.xxhash64("text").eqNullSafe(F.col(key)), "left_anti")
