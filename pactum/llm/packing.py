"""Training sequences of fixed size, packed best-fit under conflicts.

Documents are cut into pieces that fit a sequence and placed longest first.
Open sequences are ordered by the room they have left. A piece goes to the
tightest one that has no document of its source and none of its duplicate
cluster, so the search moves on to roomier sequences until one is free of
conflicts, and opens a new one if none is. Each sequence carries its sources
and clusters as bitmaps.

The pieces are dealt out at random into shards of bounded size, which are
packed independently: a source or cluster of any size spreads over all.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactum.llm.arrays import ends, slices
from pactum.llm.encoding import word_encoder
from pactum.llm.near_duplicates import SIGNATURE, linked_texts, row_key, sign
from pactum.llm.shingles import hashed_words, split_words
from pactum.llm.storage import stored

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
DOCS_PER_SHARD = 20_000
# Sources or clusters that share a bit are kept apart as if they were one.
BITMAP_BITS = 1024

def cut_word(word: str, tokenizer: Tokenizer, room: int) -> Iterator[tuple[int, int]]:
    """End and tokens of the parts of a long word, cut between its tokens so that each has at most ``room``.

    A part alone may split into other tokens than within the word, so each is
    encoded again and shortened until it fits.
    """
    cuts = [end for _, end in tokenizer.encode(word, add_special_tokens=False).offsets]
    start = 0
    while start < len(word):
        last = bisect_right(cuts, start) + room - 1
        end = cuts[last] if last < len(cuts) - 1 else len(word)
        while (n := len(tokenizer.encode(word[start:end], add_special_tokens=False).ids)) > room:
            if end == start + 1:
                raise ValueError(f"a single character has {n} tokens, more than the {room} that fit")
            last = min(last, len(cuts)) - (n - room)
            end = max(start + 1, min(end - 1, cuts[max(last, 0)]))
        yield end, n
        start = end


def cut(text: str, lengths: np.ndarray, room: int, tokenizer: Tokenizer) -> Iterator[tuple[int, int, int]]:
    """Start, end and tokens of the pieces of a text, each of at most ``room`` tokens.

    Texts are cut between words, and within a word only if it is longer than that.
    """
    starts, stops = word_places(text)
    sums = ends(lengths)
    start = end = total = word = 0
    while word < len(lengths):
        # All words up to here still fit.
        last = int(np.searchsorted(sums, sums[word] + room - total, "right")) - 1
        if last > word:
            end, total, word = int(stops[last - 1]), total + int(sums[last] - sums[word]), last
            continue
        if total:
            yield start, end, total
            start, total = int(starts[word]), 0
        if lengths[word] > room:
            first = int(starts[word])
            for stop, n in cut_word(text[first:int(stops[word])], tokenizer, room):
                if total:
                    yield start, end, total
                    start = end
                end, total = first + stop, n
            word += 1
    yield start, len(text), total


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and stop, in code points."""
    data = np.frombuffer(text.encode(), np.uint8)
    gap = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13)), [True]])
    points = ends((data & 0xC0) != 0x80)
    return points[np.flatnonzero(gap[:-1] & ~gap[1:])], points[np.flatnonzero(~gap[:-1] & gap[1:])]


def _cutter(tokenizer_path: str, capacity: int, with_text: bool, signed: bool):
    """Task function: the pieces of each document, each with one token more for its end.

    If ``signed``, a document's first piece also has its signature, and all its pieces the text's digest.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in slices(batches, max_bytes=8 << 20):
            texts = batch.column("text")
            split = split_words(texts)
            lengths, bounds = encoder.word_lengths(*split)
            totals = np.diff(np.concatenate([[0], np.cumsum(lengths)])[bounds])
            chars = pc.fill_null(pc.utf8_length(texts), 0).to_numpy()
            rows, parts = [], []
            for i, total in enumerate(totals.tolist()):
                if total < capacity:
                    rows.append((i, i, 0, int(chars[i]), total + 1))
                else:
                    text = texts[i].as_py()
                    for start, end, n in cut(text, lengths[bounds[i]:bounds[i + 1]][_shown(text)], capacity - 1, encoder.tokenizer):
                        rows.append((i, len(texts) + len(parts), start, end, n + 1))
                        parts.append(text[start:end])
            i, part, start, end, n = zip(*rows, strict=True)
            columns = batch.drop_columns(["text"]).take(pa.array(i))
            places = {"start": pa.array(start, pa.int64()), "end": pa.array(end, pa.int64()), "n_tokens": pa.array(n, pa.int64())}
            if with_text:
                places["text"] = pa.concat_arrays([texts, pa.array(parts, texts.type)]).take(pa.array(part))
            if signed:
                first = pa.array([None if at else row for row, at in zip(i, start, strict=True)], pa.int64())
                for name, values in zip(SIGNATURE, sign(*hashed_words(*split)), strict=True):
                    places[name] = values.take(pa.array(i) if name == "text1" else first)
            yield pa.RecordBatch.from_arrays([*columns.columns, *places.values()], names=[*columns.schema.names, *places])

    return pieces


def _shown(text: str) -> slice:
    """The words without the empty ones that splitting leaves at the ends of a text."""
    space = "\t\n\x0b\x0c\r "
    return slice(int(text[0] in space), -1 if text[-1] in space else None)


class Packer:
    """Open sequences of one shard by the room they have left and the sources they hold."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        # Per room left: source bitmap -> sequences, each [number, pieces so far, cluster bitmap].
        self.open: list[dict[int, list[list[int]]]] = [{} for _ in range(capacity + 1)]
        self.rooms = 0  # a bit for every room that some sequence has left

    def _tightest(self, need: int, source: int, cluster: int) -> tuple[int, int, list[int]] | None:
        """Take out the fullest sequence that has the room and no conflict."""
        rooms = self.rooms >> need << need
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            for sources, sequences in self.open[room].items():
                if not sources & source:
                    for i in range(len(sequences) - 1, -1, -1):
                        if not sequences[i][2] & cluster:
                            found = sequences.pop(i)
                            if not sequences:
                                del self.open[room][sources]
                            if not self.open[room]:
                                self.rooms ^= 1 << room
                            return room, sources, found
            rooms &= rooms - 1
        return None

    def place(self, need: int, source: int, cluster: int) -> tuple[int, int]:
        """The sequence and the position in it for a piece, given its length and its source and cluster bits."""
        room, sources, sequence = self._tightest(need, source, cluster) or (self.capacity, 0, [self.count, 0, 0])
        self.count += sequence[1] == 0
        number, position, clusters = sequence
        if (left := room - need) > 0:
            self.open[left].setdefault(sources | source, []).append([number, position + 1, clusters | cluster])
            self.rooms |= 1 << left
        return number, position


def _packer(capacity: int):
    """Task function: place pieces that come shard by shard, the longest first."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, packer = None, None
        bit = lambda x: 0 if x is None else 1 << x % BITMAP_BITS
        for batch in batches:
            placed = []
            for shard, source, cluster, n in zip(*(batch.column(c).to_pylist() for c in ("shard", "source_key", "cluster", "n_tokens")),
                                                 strict=True):
                if shard != current:
                    current, packer = shard, Packer(capacity)
                number, position = packer.place(n, bit(source), bit(cluster))
                placed.append(((shard << 32) + number, position))
            ids, positions = zip(*placed, strict=True) if placed else ((), ())
            kept = batch.drop_columns(["shard", "source_key", "cluster"])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(positions, pa.int64()), *kept.columns],
                                             names=["sequence_id", "position", *kept.schema.names])

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   cluster: Column | None = None, with_text: bool = True, near_copies: bool = False) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``, ``source``) into sequences of at most ``capacity`` tokens.

    One row per piece: its ``sequence_id`` and ``position``, ``doc_id``, the
    piece's ``start`` and ``end`` in the text (code points), its tokens with
    one for the end of a piece, and with ``with_text`` its text. ``cluster`` is
    an integer column that equals in duplicates; without it, equal texts are.
    With ``near_copies``, near duplicates are found first and are the
    clusters; their texts are signed in the pass that counts their tokens.
    Null texts are empty pieces. Rows without a source conflict by cluster
    only, and each repeated row is packed.
    """
    n_shards = -(-docs.count() // DOCS_PER_SHARD)
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(max(n_shards, 1))).alias("shard"),
        F.when(F.col("source").isNotNull(), F.xxhash64("source")).alias("source_key"),
        row_key().alias("cluster") if near_copies else F.xxhash64("text").alias("cluster") if cluster is None
        else cluster.cast("long").alias("cluster"))
    text = ", text string" if with_text else ""
    places = "doc_id long, start long, end long, n_tokens long" + text
    signature = "".join(f", {c} long" for c in SIGNATURE) if near_copies else ""
    pieces = docs.select("shard", "source_key", "cluster", "doc_id", "text").mapInArrow(
        _cutter(tokenizer_path, capacity, with_text, near_copies), f"shard long, source_key long, cluster long, {places}{signature}")
    if near_copies:
        columns = [c for c in pieces.columns if c not in SIGNATURE]
        pieces = stored(pieces, "signed-pieces")
        signed = pieces.where("n_words IS NOT NULL").select(F.col("cluster").alias("row_key"), "doc_id", *SIGNATURE)
        texts, linked = linked_texts(signed, docs.select(F.col("cluster").alias("row_key"), "text"))
        linked = texts.join(linked, "node").groupBy("text1").agg(F.min("component").alias("component"))
        # A text without near copies is its own cluster.
        pieces = pieces.join(linked, "text1", "left").withColumn("cluster", F.coalesce("component", "text1")).select(*columns)
    return pieces.repartition("shard").sortWithinPartitions("shard", F.desc("n_tokens"), "doc_id", "start", "cluster") \
        .mapInArrow(_packer(capacity), f"sequence_id long, position long, {places}")
