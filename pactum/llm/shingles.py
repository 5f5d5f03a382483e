"""Word shingles of many texts at once, as 64-bit hashes.

A word is a run without ASCII white space, in lower case. A shingle is five
words in a row; a shorter text is one shingle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pactum.llm.arrays import ends

WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def split_words(texts: pa.Array) -> tuple[pa.ListArray, pa.DictionaryArray]:
    """Each text's words, and all words in a row with every different one stored once.

    Splitting leaves an empty word before leading and after trailing white space.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    return lists, lists.flatten().dictionary_encode()


def hashed_words(lists: pa.ListArray, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The split words as hashes, without empty ones, and each text's start with the total at the end."""
    known = pc.utf8_lower(words.dictionary).to_pandas().to_numpy(object)
    codes = words.indices.to_numpy()
    hashes = pd.util.hash_array(known, categorize=False)[codes] if len(known) else np.zeros(0, np.uint64)
    full = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)[codes]
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))[full]
    return hashes[full], ends(np.bincount(owner, minlength=len(lists)))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts in a row as hashes, and each text's start with the total at the end."""
    return hashed_words(*split_words(texts))


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all texts in a row, and each text's start with the total at the end."""
    n = np.diff(starts)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    to = ends(counts)
    at = np.arange(to[-1]) + np.repeat(starts[:-1] - to[:-1], counts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    short = np.repeat(n < size, counts)
    left = np.repeat(n, counts)
    for i in range(size):
        word = padded[at + i]
        if short.any():
            word[short & (i >= left)] = 0
        out = out * _STEP + word
    return mixed(out), to
