"""Ranked lexical search by range maxima over posting lists.

A document's score for an item is the sum, over the item's terms, of the
term's weight times its impact in the document. Documents are searched in
shards of bounded size. A shard keeps, for every term, the list of documents
that hold it, and a sparse table from which the highest impact between any
two documents is read in constant time.

For an item, the search starts with the interval of all documents of a
shard. The terms' highest impacts in an interval add up to a bound for every
document in it. The intervals with the highest bounds are split first, at the
document with the highest single impact, which is scored; once an interval is
short, all its documents are. The search ends when no bound reaches the last
place of the ranking so far, which a task carries on from shard to shard.
Within a shard, documents lie next to others that repeat the same term most,
mostly of one language, which keeps the bounds of short intervals low.

Scores are whole numbers, so the order doesn't depend on how work is split.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pactum.llm.arrays import ends, slices
from pactum.llm.storage import stored

K = 20
SLOPE, SCALE = 12, 1_000_000_000
# Terms of the items that are searched in one pass over the documents.
TERMS_PER_PASS = 200_000
# Postings of a shard: its table takes up to 20 times 8 bytes for each.
SHARD_POSTINGS = 600_000
# Documents of an interval that is scored in full instead of split.
SHORT = 256
# Intervals that are split in one step.
STEP = 32

# Every byte of a term in lower case; zero for the ASCII characters that separate terms.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[ord("A"):ord("Z") + 1] += 32
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0


def text_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in a row, in UTF-8, and the number of the text that each is in."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    letters = _LETTERS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = letters != 0
    # A term starts after a separator or where a text starts.
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(letters)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    offsets = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside)) if len(starts) else np.zeros(1, np.int64)
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters[inside])])
    return terms, np.searchsorted(bounds, starts, "right") - 1


def _count_terms(known: pa.Array):
    """Task function: each text's number of terms, and how often it holds each of the ``known`` ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=8 << 20):
            terms, owner = text_terms(batch.column("text"))
            number = pc.index_in(terms, value_set=known)
            there = number.is_valid().to_numpy(zero_copy_only=False)
            held, times = np.unique(owner[there] * len(known) + number.drop_null().to_numpy(), return_counts=True)
            bounds = ends(np.bincount(held // max(len(known), 1), minlength=batch.num_rows)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(owner, minlength=batch.num_rows)),
                 pa.ListArray.from_arrays(bounds, pa.array((held % max(len(known), 1)).astype(np.int32))),
                 pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))],
                names=["doc_id", "n_terms", "terms", "times"])

    return count


class Shard:
    """The posting lists of some documents, numbered from 0, with a range-maximum table over them."""

    def __init__(self, n_docs: int, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((docs, terms))
        self.n_docs, self.docs, self.impacts = n_docs, docs[order], impacts[order]
        self.keys = terms[order].astype(np.int64) * n_docs + self.docs
        # A peak holds an impact and, in the lower half, its document. Lists lie one after
        # another, so one table serves them all; no list is longer than the shard.
        peaks = [self.impacts << 32 | self.docs]
        while 1 << len(peaks) <= n_docs:
            half, last = 1 << (len(peaks) - 1), peaks[-1]
            longer = last.copy()
            np.maximum(last[:-half], last[half:], out=longer[:-half]) if half < len(last) else None
            peaks.append(longer)
        self.peaks = np.stack(peaks)

    def bounds(self, terms: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals of documents: a bound for their scores, and the document with the highest impact."""
        rows = terms[:, None] * self.n_docs
        a, b = np.searchsorted(self.keys, rows + low), np.searchsorted(self.keys, rows + high)
        level = np.frexp(np.maximum(b - a, 1))[1] - 1
        last = len(self.keys) - 1
        peak = np.where(b > a, np.maximum(self.peaks[level, np.minimum(a, last)],
                                          self.peaks[level, np.maximum(b - (1 << level), 0)]), 0)
        impacts = (peak >> 32) * weights[:, None]
        return impacts.sum(0), peak[impacts.argmax(0), np.arange(len(low))] & 0xFFFFFFFF

    def scores(self, terms: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of some intervals that hold any of the terms, with their scores."""
        rows = terms[:, None] * self.n_docs
        a, b = np.searchsorted(self.keys, rows + low).ravel(), np.searchsorted(self.keys, rows + high).ravel()
        to = ends(b - a)
        at = np.arange(to[-1]) + np.repeat(a - to[:-1], b - a)
        # Sums stay far below 2^53, up to which doubles hold every whole number.
        total = np.bincount(self.docs[at], self.impacts[at] * np.repeat(np.repeat(weights, len(low)), b - a), self.n_docs)
        found = np.flatnonzero(total)
        return found, total[found].astype(np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that include the best ``k`` of those that score ``least`` or more."""
        docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        low, high = np.array([0]), np.array([self.n_docs])
        bound, peak = self.bounds(terms, weights, low, high)
        while len(low):
            best = np.argsort(-bound)[:STEP]
            rest = np.ones(len(low), bool)
            rest[best] = False
            a, b, split = low[best], high[best], peak[best]
            short = b - a <= SHORT
            found, score = self.scores(terms, weights, np.where(short, a, split), np.where(short, b, split + 1))
            docs.append(found)
            scores.append(score)
            so_far = np.concatenate(scores)
            if len(so_far) >= k:
                least = max(least, int(np.partition(so_far, -k)[-k]))
            a, b, split = a[~short], b[~short], split[~short]
            a, b = np.concatenate([a, split + 1]), np.concatenate([split, b])
            a, b = a[a < b], b[a < b]
            more, at = self.bounds(terms, weights, a, b)
            low, high, bound, peak = (np.concatenate([x[rest], y]) for x, y in ((low, a), (high, b), (bound, more), (peak, at)))
            # Equal scores are ranked by id, so an interval that can only draw level stays.
            open_ = (bound >= least) & (bound > 0)
            low, high, bound, peak = low[open_], high[open_], bound[open_], peak[open_]
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        good = scores >= least
        return docs[good], scores[good]


class Items:
    """Items as weighted terms, and the corpus figures that impacts depend on."""

    def __init__(self, items: list[tuple[int, dict[int, int]]], holders: dict[int, int], n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, n_terms
        self.items = []
        for item, times in items:
            weighed = [(t, n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))))
                       for t, n in times.items() if t in holders]
            terms, weights = (np.array(x, np.int64) for x in zip(*weighed, strict=True)) if weighed else (np.zeros(0, np.int64),) * 2
            self.items.append((item, terms, weights))

    def impacts(self, lengths: np.ndarray, times: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """How much each posting counts, by its term's ``times`` in a document and the document's length."""
        # In Python's numbers, as the product of lengths and documents can pass 64 bits.
        m = np.array([75 + 25 * n * self.n_docs // self.n_terms for n in lengths.tolist()], np.int64)
        times = times.astype(np.int64)
        return SCALE * times // (1000 * times + SLOPE * m[docs])


def _search(shared, k: int):
    """Task function: the best ``k`` documents of this task for every item."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
        part, size = [], 0
        for batch in batches:
            stops = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy())
            start = 0
            while start < batch.num_rows:
                gone = int(stops[start - 1]) if start else 0
                stop = max(int(np.searchsorted(stops, gone + SHARD_POSTINGS - size, "right")), start + (not part))
                if stop > start:
                    part.append(batch.slice(start, stop - start))
                    size += int(stops[stop - 1]) - gone
                if stop < batch.num_rows:
                    yield part
                    part, size = [], 0
                start = stop
        if part:
            yield part

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none, np.zeros(0, bool))] * len(items.items)
        for part in shards(batches):
            table = pa.Table.from_batches(part).combine_chunks()
            lists = table["terms"].combine_chunks()
            terms, times = lists.flatten().to_numpy(), table["times"].combine_chunks().flatten().to_numpy()
            docs, lengths = np.repeat(np.arange(len(table)), pc.list_value_length(lists).to_numpy()), table["n_terms"].to_numpy()
            top = np.zeros(len(table), np.int64)
            np.maximum.at(top, docs, times.astype(np.int64) << 32 | terms)
            order = np.lexsort((lengths, top & 0xFFFFFFFF))
            shard = Shard(len(table), np.argsort(order)[docs], terms, items.impacts(lengths, times, docs))
            ids, named = table["doc_id"].fill_null(0).to_numpy()[order], table["doc_id"].is_valid().to_numpy()[order]
            for i, (_, wanted, weights) in enumerate(items.items):
                if len(wanted):
                    own, scores, known = best[i]
                    found, score = shard.search(wanted, weights, int(scores[-1]) if len(scores) == k else 1, k)
                    own, scores, known = (np.concatenate(x) for x in ((own, ids[found]), (scores, score), (known, named[found])))
                    order = np.lexsort((own, known, -scores))[:k]
                    best[i] = own[order], scores[order], known[order]
        for (item, _, _), (own, scores, known) in zip(items.items, best, strict=True):
            if len(own):
                yield pa.RecordBatch.from_pydict({"item_id": pa.array([item] * len(own), pa.int64()),
                                                  "doc_id": pa.array(own, mask=~known), "score": scores})

    return search


def _passes(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """The items with their terms, in parts of a bounded number of terms."""
    part, size = [], 0
    for row in items.selectExpr("CAST(item_id AS LONG) AS item_id", "text").toLocalIterator():
        terms = Counter(text_terms(pa.array([row.text], pa.string()))[0].to_pylist())
        part.append((row.item_id, terms))
        size += len(terms)
        if size >= TERMS_PER_PASS:
            yield part
            part, size = [], 0
    yield part


def rank_documents(docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) with the highest score for each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal
    scores rank by ascending id, null first. Only scores above 0 count, so an
    item without a known term has no rows, and neither has a null or empty
    text. Rows that repeat a ``doc_id`` are ranked each; rows that repeat an
    ``item_id`` are searched as one longer item.

    Documents are read and never shuffled, once for every two hundred
    thousand terms of items; each task returns at most ``k`` rows an item.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    found = None
    for part in _passes(items):
        known = sorted(set().union(*(terms for _, terms in part)))
        number = {term: i for i, term in enumerate(known)}
        counted = stored(docs.mapInArrow(_count_terms(pa.array(known, pa.large_binary())),
                                         "doc_id long, n_terms long, terms array<int>, times array<int>"), "ranked-terms")
        n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
        shared = spark.sparkContext.broadcast(Items(
            [(item, {number[t]: n for t, n in terms.items()}) for item, terms in part], holders, n_docs, n_terms))
        best = stored(counted.where(F.size("terms") > 0).mapInArrow(_search(shared, k), "item_id long, doc_id long, score long"), "ranked")
        shared.unpersist()
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
