import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pactum.llm.encoding import word_encoder
from pactum.llm.token_codes import Segment, token_corpus, write_token_files
from pactum.llm.storage import read_range
from pactum.session import run_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _plain(text):
    return word_encoder(PATH).tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30), st.lists(st.sampled_from(
    ["don't", " ", "It's", "é", "İS!", "Straße", "!?", "'", "12a", "<|endoftext|>", "\n", " ", "ÉTÉ", "…", "a.b", "<|",
     "漢字", "👍🏽", "Σ", "K"]), max_size=9).map("".join)), max_size=6))
def test_word_encoding_equals_encoding_whole_texts(texts):
    got = list(word_encoder(PATH).encode(pa.array(texts, pa.string())))
    assert [n for _, lengths in got for n in lengths] == [len(_plain(t)) for t in texts]
    assert [i for ids, _ in got for i in ids] == [i for t in texts for i in _plain(t)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=700), max_size=4))
def test_segments_give_back_every_token(docs):
    ids = np.array([i for d in docs for i in d], np.uint32)
    segment = Segment.of(np.arange(len(docs)), np.array([len(d) for d in docs], np.int64), ids)
    again = Segment.read(b"".join(segment.buffers()))
    assert again.doc_ids.tolist() == list(range(len(docs)))
    start = 0
    for doc, stop in zip(docs, again.stops.tolist(), strict=True):
        assert again.tokens(start, stop).tolist() == doc
        start = stop
    assert [again.token(i) for i in range(0, len(ids), 97)] == ids[::97].tolist()


def test_files_hold_the_corpus_in_order(spark):
    rows = [(9, "It's the end.", 1), (3, None, 2), (5, "", 3), (3, "Twice", 4), (None, "no id", 5), (7, "long words " * 90_000, 6)]
    rows += [(100 + i, f"text {i}", 0) for i in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start long")
    got = sorted(token_corpus(df, PATH).collect(), key=lambda r: (r.start, r.n_tokens))
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    texts = {r[0]: r[1] for r in rows if r[0] != 3}
    total = 0
    for r in got:
        assert r.start == total
        total += r.n_tokens
        if r.doc_id != 3:
            ids = np.array([*_plain(texts[r.doc_id]), 1], "<u4")
            assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids))
    assert token_corpus(df.limit(0), PATH).collect() == []


def test_a_token_is_read_from_its_file(spark):
    df = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    files = write_token_files(df, PATH, 1, run_dir(spark, "tokens")).collect()
    segment = Segment.read(read_range(files[0].path))
    assert [segment.token(i) for i in range(4)] == [*_plain("one two three"), 1]
