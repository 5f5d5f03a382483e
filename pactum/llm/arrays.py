"""Array helpers for tasks that work on batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``max_bytes`` of text, or one row if it is longer."""
    for batch in batches:
        sizes = batch.column(column).is_valid().to_numpy(zero_copy_only=False) * text_bytes(batch.column(column))
        start, total = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if total and total + n > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < batch.num_rows:
            yield batch.slice(start)


def text_bytes(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1] or b"\0" * 8, width)[texts.offset:texts.offset + len(texts) + 1]
    return np.diff(offsets).astype(np.int64) if len(texts) else np.zeros(0, np.int64)


def ends(lengths: np.ndarray) -> np.ndarray:
    """Start offsets of consecutive runs, with the total at the end."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def take_runs(values: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``values``, one after another, and their lengths."""
    lengths = (offsets[1:] - offsets[:-1])[which]
    to = ends(lengths)
    at = np.arange(to[-1])
    at += np.repeat(offsets[:-1][which] - to[:-1], lengths)
    return values[at], lengths
