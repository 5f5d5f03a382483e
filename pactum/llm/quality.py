"""Document quality from a conditional random field over lines.

Every line of a document is labelled good or bad. What a line looks like (its
shares of capitals, digits, symbols, punctuation and words said twice in a
row, its length and word length) and what the lines before and after it look like speak for either
label, and so does the label of its neighbour. The chain's forward and
backward passes turn that into each line's probability of being good; their
mean, weighted by line length, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactum.llm.arrays import ends, slices
from pactum.llm.columns import unused
from pactum.llm.shingles import word_hashes
from pactum.llm.storage import stored

# Labelled documents that a model is fitted on; they are the only rows that reach the driver, as counts per line.
TRAINING_DOCS = 5000
MIN_SCORE = 0.3
STEPS, LEARNING_RATE, SHRINKAGE = 150, 0.3, 1e-4

_UPPER, _LOWER, _DIGIT, _SPACE, _STOP, _SYMBOL, _OTHER, _REPEATED = range(8)
_SHOWN = [_UPPER, _LOWER, _DIGIT, _STOP, _SYMBOL]
_CLASS = np.full(256, _SYMBOL, np.uint8)
_CLASS[ord("A"):ord("Z") + 1], _CLASS[ord("a"):ord("z") + 1], _CLASS[ord("0"):ord("9") + 1] = _UPPER, _LOWER, _DIGIT
_CLASS[list(b"\t\x0b\x0c\r ")], _CLASS[list(b".,;:'\"()?-")] = _SPACE, _STOP
_CLASS[0x80:0xC0], _CLASS[0xC0:] = _OTHER, _LOWER  # further bytes of a character; first bytes count as a letter


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts of every line that isn't blank, and each text's first line with the total at the end.

    Counted are the characters of each class and the words that repeat the one before.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    texts = pa.concat_arrays([texts, pa.array([], pa.large_string())])
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    starts = np.union1d(np.flatnonzero(data == 10) + 1, bounds[:-1][np.diff(bounds) > 0])
    starts = starts[starts < len(data)]
    line = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(data))))
    counts = np.bincount(line * 8 + np.where(data == 10, _OTHER, _CLASS[data]), minlength=len(starts) * 8).reshape(-1, 8)
    lines = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    words, firsts = word_hashes(lines)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    counts[:, _REPEATED] = np.bincount(np.searchsorted(firsts, again[~np.isin(again, firsts)], "right") - 1, minlength=len(starts))
    full = counts[:, _SHOWN].sum(1) > 0
    owner = np.searchsorted(bounds, starts[full], "right") - 1
    return counts[full].astype(np.int32), ends(np.bincount(owner, minlength=len(texts)))


def features(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What each line and its neighbours look like; lines beyond the text's ends are all zero."""
    size = np.maximum(counts[:, _SHOWN].sum(1), 1)
    look = np.column_stack([counts[:, [_UPPER, _DIGIT, _STOP, _SYMBOL]] / size[:, None] * 4, np.log1p(size) / 4,
                            np.log1p(size / (counts[:, _SPACE] + 1)), counts[:, _REPEATED] / (counts[:, _SPACE] + 1) * 4])
    look = np.column_stack([look, np.sqrt(look)])
    before, after = np.roll(look, 1, 0), np.roll(look, -1, 0)
    some = np.diff(starts) > 0
    before[starts[:-1][some]] = 0
    after[starts[1:][some] - 1] = 0
    return np.column_stack([np.ones(len(look)), look, before, after])


def marginals(scores: np.ndarray, links: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being good, and the expected number of each pair of neighbouring labels.

    ``scores`` speak for good over bad per line, ``links`` (2 x 2) for each
    pair of labels. All texts advance together, line by line.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = starts[:-1][order], lengths[order]
    there = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")
    own = np.exp(np.column_stack([-scores, scores]).clip(-60, 60) / 2)
    pair = np.exp(links.clip(-20, 20))
    ahead, back = np.ones_like(own), np.ones_like(own)
    for t, n in enumerate(there.tolist()):
        at = first[:n] + t
        ahead[at] = own[at] if t == 0 else own[at] * (ahead[at - 1] @ pair)
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for t in range(len(there) - 2, -1, -1):
        at = first[:there[t + 1]] + t
        back[at] = (own[at + 1] * back[at + 1]) @ pair.T
        back[at] /= back[at].sum(1, keepdims=True)
    both = ahead * back
    inner = np.ones(len(scores), bool)
    inner[starts[:-1][np.diff(starts) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] * pair * (own[at] * back[at])[:, None, :]
    return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class QualityModel:
    """Weights of the line features and of neighbouring labels, and the share of good documents."""

    weights: np.ndarray
    links: np.ndarray
    prior: float

    def score(self, counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The length-weighted mean probability of each text's lines; the prior for texts without any."""
        good, _ = marginals(features(counts, starts) @ self.weights, self.links, starts)
        size = counts[:, _SHOWN].sum(1)
        owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        total = np.bincount(owner, size, len(starts) - 1)
        mean = np.bincount(owner, size * good, len(starts) - 1) / np.maximum(total, 1)
        return np.where(total > 0, mean, self.prior).clip(0, 1)


def fit(counts: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit a model on texts whose lines all carry the text's label, by gradient steps on the chain's likelihood."""
    x = features(counts, starts)
    y = np.repeat(labels, np.diff(starts)).astype(float)
    weights, links = np.zeros(x.shape[1]), np.zeros((2, 2))
    n_pairs = np.maximum(np.diff(starts) - 1, 0)
    seen = np.diag([n_pairs[labels == 0].sum(), n_pairs[labels == 1].sum()]).astype(float)
    steps = np.zeros((2, x.shape[1] + 4))
    for i in range(1, STEPS + 1):
        good, pairs = marginals(x @ weights, links, starts)
        slope = np.concatenate([x.T @ (y - good), (seen - pairs).ravel()]) / max(len(x), 1)
        slope -= SHRINKAGE * np.concatenate([weights, links.ravel()])
        # Adam: steps of about the learning rate, along the smoothed slope.
        steps[0] = 0.9 * steps[0] + 0.1 * slope
        steps[1] = 0.99 * steps[1] + 0.01 * slope ** 2
        move = LEARNING_RATE * (steps[0] / (1 - 0.9 ** i)) / (np.sqrt(steps[1] / (1 - 0.99 ** i)) + 1e-9)
        weights, links = weights + move[:-4], links + move[-4:].reshape(2, 2)
    return QualityModel(weights, links, float((labels.sum() + 1) / (len(labels) + 2)))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label is kept for measuring: a fifth of all ids."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(5)) == 0


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, starts = line_counts(batch.column(0))
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(
            [counts[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())], names=["quality", "counts"])


def train_quality_model(docs: DataFrame, labels: DataFrame, n_docs: int = TRAINING_DOCS) -> QualityModel:
    """Fit a model on at most ``n_docs`` documents with a label (``doc_id``, ``quality``) that isn't held out.

    The sample is the same in every run. Without any labels every document scores one half.
    """
    sample = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id")) \
        .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_docs)
    rows = docs.select("doc_id", "text").join(stored(sample, "quality-sample"), "doc_id").select("text", "quality") \
        .mapInArrow(_count_lines, "quality int, counts binary").toPandas()
    counts = np.frombuffer(b"".join(rows["counts"]), np.int32).reshape(-1, 8)
    return fit(counts, ends(rows["counts"].map(len).to_numpy(np.int64) // 32), rows["quality"].to_numpy(np.int64))


def _scorer(model: QualityModel, column: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=8 << 20):
            scores = model.score(*line_counts(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, column])

    return score


def _scored(docs: DataFrame, model: QualityModel, column: str) -> DataFrame:
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_scorer(model, column), f"{schema}, {column} double")


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The quality of every document (``doc_id``, ``text``): ``doc_id`` and ``score`` from 0 to 1.

    One row per input row. Null and blank texts score the share of good documents among the labels.
    """
    return _scored(docs.select("doc_id", "text"), model, "score").select("doc_id", "score")


def drop_low_quality(docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that score at least ``min_score``, as they are."""
    score = unused(docs, "score")
    return _scored(docs, model, score).where(F.col(score) >= min_score).select(*docs.columns)
