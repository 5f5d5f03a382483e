import os
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from pactum.llm.encoding import word_encoder
from pactum.llm.packing import Packer, pack_documents
from pactum.llm.queries import packed_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 20), st.integers(0, 3), st.integers(0, 5)), max_size=60))
def test_each_piece_goes_to_the_tightest_free_sequence(pieces):
    packer, sequences = Packer(20), []
    for need, source, cluster in pieces:
        number, position = packer.place(need, 1 << source, 1 << cluster)
        free = [20 - sum(p[0] for p in s) for s in sequences
                if all(p[1] != source and p[2] != cluster for p in s) and sum(p[0] for p in s) + need <= 20]
        if number == len(sequences):
            assert not free
            sequences.append([])
        else:
            assert 20 - sum(p[0] for p in sequences[number]) == min(free)
        assert position == len(sequences[number])
        sequences[number].append((need, source, cluster))


def test_packed_documents(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["token", "words", "it's", "é!"], k=rng.randint(0, 60))), f"s{min(i % 9, 5)}") for i in range(300)]
    rows += [(1000 + i, "a text with copies", None) for i in range(40)]
    rows += [(2000, " start  " + "several words\n" * 100, "s1"), (2001, None, "s2"), (2002, "", None), (None, "no id", "s1"),
             (2003, "same", "s1"), (2003, "same", "s1"), (2004, "x" * 500, "s1")]
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, position int")
    got = pack_documents(df, PATH, capacity=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append(r)
        pieces[r.doc_id].append(r)
    texts, sources = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    count = lambda t: len(word_encoder(PATH).tokenizer.encode(t, add_special_tokens=False).ids)
    for s in sequences.values():
        assert sorted(r.position for r in s) == list(range(len(s))) and sum(r.n_tokens for r in s) <= 64
        named = [sources[r.doc_id] for r in s if sources[r.doc_id] is not None]
        assert len(named) == len(set(named))
        assert sum(texts[r.doc_id] == "a text with copies" for r in s) <= 1
    for doc, own in pieces.items():
        if doc != 2003:
            own.sort(key=lambda r: r.start)
            assert all(r.text is None if texts[doc] is None else r.text == texts[doc][r.start:r.end] for r in own)
            assert "".join("".join(r.text or "" for r in own).split()) == "".join((texts[doc] or "").split())
        assert all(r.n_tokens == count(r.text or "") + 1 for r in own)
    assert len(pieces[2003]) == 2 and len(pieces[2000]) > 2 and set(pieces) == set(texts)
    assert len(sequences) < 1.6 * sum(r.n_tokens for r in got) / 64 + 40
    assert pack_documents(df.limit(0), PATH).collect() == []


def test_long_words_are_cut_to_fit(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("漢字仮名交文章語", k=400)), "start " + "".join(rng.choices("abcdefXYZ019+/é", k=900)) + " of  the end ",
             "ab" * 700 + " " + "漢" * 90, "\u3000".join(["全角 空白"] * 60)]
    df = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    count = lambda t: len(word_encoder(PATH).tokenizer.encode(t, add_special_tokens=False).ids)
    room, pieces = defaultdict(int), defaultdict(list)
    for r in sorted(pack_documents(df, PATH, capacity=64).collect(), key=lambda r: r.start):
        assert r.n_tokens == count(r.text) + 1
        room[r.sequence_id] += count(r.text) + 1
        pieces[r.doc_id].append(r.text)
    assert max(room.values()) <= 64
    for i, text in enumerate(texts):
        assert "".join("".join(pieces[i]).split(" ")) == "".join(text.split(" "))
        assert len(pieces[i]) < 1.5 * count(text) / 63 + 2


def test_near_copies_of_different_sources_are_kept_apart(spark, tmp_path):
    rng = random.Random(3)
    text = lambda k: " ".join(rng.choices(["red", "green", "blue", "black", "white", "grey"], k=k))
    copied = text(80)
    rows = [(1, copied, "s1"), (2, copied + " one", "s2"), (None, copied + " two", "s3"), (4, copied + " three", "s4"),
            (4, text(40), "s5"), (6, text(40), "s6"), (7, text(40), "s7")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    got = packed_sequences(spark, str(tmp_path)).collect()
    near = [r.sequence_id for r in got if r.end >= len(copied)]
    assert len(got) == len(rows) and len(near) == 4
    assert len(set(near)) == 4 and {r.sequence_id for r in got} == set(near)
