"""Fast encoding of many texts with a word-based tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pactum.llm.arrays import ends, take_runs

# ASCII but the apostrophe (it starts contractions) and Latin letters but the dotted capital I (its
# lower case is two characters): words of these split and change case one character at a time.
_SIMPLE = r"^[!-&(-~À-ÖØ-öø-įı-ʯ]*$"
_SYMBOLS = r"([!-&(-/:-@\[-`{-~]+|[0-9])"
_WORDS_AT_ONCE = 1 << 20
# About 150 bytes each. The encoder forgets all when it would hold more.
_REMEMBERED = 600_000


class WordEncoder:
    """Encodes whole texts, each different word of a batch only once.

    For tokenizers that lower-case, drop white space, split words into runs
    of letters, runs of symbols and single digits, and mark the last piece
    of each with ``</w>``. For these, a text's ids are its words' ids in a
    row, so the result equals encoding the text itself; far fewer words than
    the texts hold go through the tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary for parts that are already lower-cased and split.
        self.of_parts = Tokenizer.from_file(path)
        self.of_parts.normalizer = normalizers.Sequence([])
        self.of_parts.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._forget()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            self.ends_word[i] = token.endswith("</w>")

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_ids, self.known_starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _parts(self, parts: list[str]) -> np.ndarray:
        """The place of each part's ids among the remembered ones, after encoding those that are new."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        new = [p for p in parts if p not in self.known]
        texts = [" ".join(new[i:i + 1000]) for i in range(0, len(new), 1000)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(
            np.array(e.ids, np.uint32) for e in self.of_parts.encode_batch_fast(texts, add_special_tokens=False))])
        stops = np.flatnonzero(self.ends_word[ids]) + 1
        if len(stops) != len(new):
            raise ValueError("the tokenizer does not encode word by word")
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.known_starts = np.concatenate([self.known_starts, len(self.known_ids) + stops])
        self.known_ids = np.concatenate([self.known_ids, ids])
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))

    def _one_by_one(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum())), lengths

    def _simple(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that consist of letter runs, symbol runs and digits, which share one dictionary."""
        parts = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(words), _SYMBOLS, r" \1 "))
        parts = pc.list_parent_indices(parts), parts.flatten()
        full = pc.not_equal(parts[1], "")
        owner, coded = parts[0].filter(full).to_numpy(), parts[1].filter(full).dictionary_encode()
        place = self._parts(coded.dictionary.to_pylist())
        ids, lengths = take_runs(self.known_ids, self.known_starts, place[coded.indices.to_numpy()])
        return ids, np.bincount(owner, lengths, len(words)).astype(np.int64)

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in a row, and each word's start among them with the total at the end."""
        simple = pc.match_substring_regex(words, _SIMPLE)
        for token in self.special:
            simple = pc.and_not(simple, pc.match_substring(words, token, ignore_case=True))
        a, n_a = self._simple(words.filter(simple))
        b, n_b = self._one_by_one(words.filter(pc.invert(simple)))
        # Words stand in the order simple, others; give each its start there.
        mask = simple.to_numpy(zero_copy_only=False)
        place = np.empty(len(words), np.int64)
        place[mask], place[~mask] = np.arange(len(n_a)), len(n_a) + np.arange(len(n_b))
        ids, lengths = take_runs(np.concatenate([a, b]), ends(np.concatenate([n_a, n_b])), place)
        return ids, ends(lengths)

    def word_lengths(self, lists: pa.ListArray, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of every word, and each text's first word with the total at the end.

        Takes texts as ``split_words`` splits them.
        """
        _, offsets = self._distinct(words.dictionary)
        bounds = lists.offsets.to_numpy().astype(np.int64)
        return np.diff(offsets)[words.indices.to_numpy()], bounds - bounds[0]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of consecutive groups of ``texts`` (in a row) and the number of ids of each text.

        Null texts count as empty.
        """
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = lists.flatten().dictionary_encode()
        ids, offsets = self._distinct(words.dictionary)
        codes = words.indices.to_numpy()
        bounds = lists.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + _WORDS_AT_ONCE, "right")) - 1)
            out, lengths = take_runs(ids, offsets, codes[bounds[start]:bounds[stop]])
            yield out, np.diff(ends(lengths)[bounds[start:stop + 1] - bounds[start]])
            start = stop


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per tokenizer file and process, so that it keeps the words of earlier batches."""
    return WordEncoder(path)
