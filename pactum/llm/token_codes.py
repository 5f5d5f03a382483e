"""Token ids in files that give access to any token without decoding its neighbours.

An id is split into chunks of eight bits, lowest first. Level 0 holds the
first chunk of every id, level 1 the second chunk of those ids that need
one, and so on. A bitmap per level marks the ids that continue on the next
level, and a rank directory counts the marks before every 512th bit. Token
``i`` is read by following its marks: its place on the next level is the
number of marks before it.

A file holds the documents of one key range (``Segment``)::

    magic "DACT", uint32 number of levels, uint64 documents, uint64 tokens
    int64 doc_id per document (the smallest int64 for null)
    uint64 end of each document's tokens
    per level: uint64 chunks, the chunks, the bitmap, the directory (uint64)
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pactum.llm.arrays import ends, slices
from pactum.llm.encoding import word_encoder
from pactum.llm.storage import read_range, spread, write_new
from pactum.session import run_dir

MAGIC = b"DACT"
RANK_BITS = 512
NULL_ID = np.iinfo(np.int64).min
# A segment is closed after the document that takes it past this many tokens.
SEGMENT_TOKENS = 4_000_000


class Level:
    """Chunks of one level with the marks of those ids that continue on the next."""

    def __init__(self, chunks: np.ndarray, bitmap: np.ndarray, directory: np.ndarray):
        self.chunks, self.bitmap, self.directory = chunks, bitmap, directory

    @classmethod
    def of(cls, ids: np.ndarray) -> Level:
        marks = np.zeros(-(-len(ids) // RANK_BITS) * RANK_BITS, np.uint8)
        marks[:len(ids)] = ids > 0xFF
        counts = marks.reshape(-1, RANK_BITS).sum(1, dtype=np.uint64)
        return cls((ids & 0xFF).astype(np.uint8), np.packbits(marks), np.concatenate([[0], np.cumsum(counts)]).astype("<u8"))

    def rank(self, i: int) -> int:
        """The number of marks before place ``i``."""
        block = i // RANK_BITS
        bits = np.unpackbits(self.bitmap[block * RANK_BITS // 8:-(-i // 8)])
        return int(self.directory[block]) + int(bits[:i - block * RANK_BITS].sum())

    def marked(self, start: int, stop: int) -> np.ndarray:
        """Which of the places ``start`` to ``stop`` are marked."""
        return np.unpackbits(self.bitmap[start // 8:-(-stop // 8)])[start % 8:][:stop - start].astype(bool)


class Segment:
    """The token ids of consecutive documents as directly addressable codes."""

    def __init__(self, doc_ids: np.ndarray, stops: np.ndarray, levels: list[Level]):
        self.doc_ids, self.stops, self.levels = doc_ids, stops, levels

    @classmethod
    def of(cls, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> Segment:
        levels = []
        while len(ids) or not levels:
            levels.append(Level.of(ids))
            ids = ids[ids > 0xFF] >> 8
        return cls(np.asarray(doc_ids, "<i8"), np.cumsum(lengths).astype("<u8"), levels)

    def buffers(self) -> list[bytes]:
        """The file's parts in order."""
        head = [MAGIC, np.uint32(len(self.levels)).tobytes(),
                np.array([len(self.doc_ids), len(self.levels[0].chunks)], "<u8").tobytes(),
                self.doc_ids.tobytes(), self.stops.tobytes()]
        return head + [b for x in self.levels for b in (
            np.uint64(len(x.chunks)).tobytes(), x.chunks.tobytes(), x.bitmap.tobytes(), x.directory.tobytes())]

    @classmethod
    def read(cls, data: bytes) -> Segment:
        """A segment from a file's bytes."""
        if data[:4] != MAGIC:
            raise ValueError("not a token code file")
        at = 8

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, n, at)
            at += out.nbytes
            return out

        n_docs, _ = take("<u8", 2).tolist()
        doc_ids, stops, levels = take("<i8", n_docs), take("<u8", n_docs), []
        for _ in range(int.from_bytes(data[4:8], "little")):
            n = int(take("<u8", 1)[0])
            blocks = -(-n // RANK_BITS)
            levels.append(Level(take("u1", n), take("u1", blocks * RANK_BITS // 8), take("<u8", blocks + 1)))
        return cls(doc_ids, stops, levels)

    def token(self, i: int) -> int:
        """The id at place ``i``, from one byte, one mark and one rank per level."""
        out = 0
        for k, level in enumerate(self.levels):
            out |= int(level.chunks[i]) << (8 * k)
            if not level.marked(i, i + 1)[0]:
                break
            i = level.rank(i)
        return out

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids at the places ``start`` to ``stop``: a run on every level."""
        out = np.zeros(stop - start, np.uint32)
        there = np.arange(stop - start)
        for k, level in enumerate(self.levels):
            out[there] |= level.chunks[start:stop].astype(np.uint32) << np.uint32(8 * k)
            there = there[level.marked(start, stop)]
            if not len(there):
                break
            start = level.rank(start)
            stop = start + len(there)
        return out


def _writer(tokenizer_path: str, end_id: int, folder: str):
    """Task function: encode texts in their order and write them as segments, one result row for each."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = word_encoder(tokenizer_path)
        kept: list[tuple] = []

        def close() -> tuple:
            doc_ids, lengths, ids = (np.concatenate(x) for x in zip(*kept, strict=True))
            kept.clear()
            path = write_new(folder, ".dact", Segment.of(doc_ids, lengths, ids).buffers())
            return path, len(doc_ids), len(ids)

        for batch in slices(batches, max_bytes=12 << 20):
            doc_ids = batch.column(0).fill_null(int(NULL_ID)).to_numpy()
            for ids, lengths in encoder.encode(batch.column(1)):
                kept.append((doc_ids[:len(lengths)], lengths + 1,
                             np.insert(ids, ends(lengths)[1:], end_id).astype(np.uint32)))
                doc_ids = doc_ids[len(lengths):]
                if sum(len(x[2]) for x in kept) >= SEGMENT_TOKENS:
                    yield close()
        if kept:
            yield close()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        for i, (path, n_docs, n_tokens) in enumerate(rows(batches)):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "segment": pa.array([i], pa.int32()),
                                              "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    return write


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Encode every text and write the ids, in ascending ``doc_id`` order, as segment files in ``folder``.

    Returns the stored list of files: ``part`` and ``segment`` order them,
    ``start`` counts the tokens before each. The texts are dealt out by
    ranges of ``doc_id`` and encoded as they stream through their task, so a
    task holds one segment at a time. Null texts count as empty, null ids
    come first, and rows that repeat an id stay next to each other.
    """
    spark = docs.sparkSession
    ordered = (docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(_writer(tokenizer_path, end_id, f"{folder}/segments"),
                       "part int, segment int, path string, n_docs long, n_tokens long") \
        .write.parquet(f"{folder}/files")
    # One row per segment of some four million tokens.
    order = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files") \
        .withColumn("start", F.coalesce(F.sum("n_tokens").over(order), F.lit(0).cast("long")))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            segment = Segment.read(read_range(path))
            stops = segment.stops.astype(np.int64)
            starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)
            sums = [zlib.crc32(segment.tokens(a, b).astype("<u4")) for a, b in zip(starts, stops, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(segment.doc_ids, mask=segment.doc_ids == NULL_ID),
                "start": start + starts, "n_tokens": stops - starts, "ids_crc32": pa.array(sums, pa.int64())})


def read_token_summaries(files: DataFrame) -> DataFrame:
    """What the files hold, one row per document: its place in the whole corpus, size and checksum."""
    return spread(files.select("path", "start")).mapInArrow(
        _summaries, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_corpus(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write the corpus as token files below the shared checkpoint folder and summarise what they hold."""
    return read_token_summaries(write_token_files(docs, tokenizer_path, end_id, run_dir(docs.sparkSession, "tokens")))
