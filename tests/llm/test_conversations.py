from pactum.llm import conversations
from pactum.llm.conversations import maximal_conversations

# The chat turns are made up for the test.


def test_snapshots_of_longer_conversations_are_dropped(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None)]
    logs = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: [("user", "hi"), ("assistant", "hello!")], 6: talk[1:2], 7: [(None, "")],
            8: [("user", "1:xhi")], 9: talk[:2]}
    rows = [(c, t, role, text, "x") for c, turns in logs.items() for t, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "nobody's", "x")]
    df = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, hash string")
    got = {r.conv_id: (r.n_turns, r.text) for r in maximal_conversations(df).collect()}
    expected = {}
    for c, turns in sorted(logs.items()):
        turns = [(r or "", t or "") for r, t in turns]
        others = [[(r or "", t or "") for r, t in o] for d, o in logs.items() if d < c or len(o) > len(turns)]
        if not any(o[:len(turns)] == turns and (len(o) > len(turns) or o == turns) for o in others):
            expected[c] = len(turns), "".join(f"<|{r}|>\n{t}<|end|>\n" for r, t in turns)
    assert got == expected and set(got) == {3, 5, 6, 7, 8}
    assert maximal_conversations(df.limit(0)).collect() == []


def test_a_long_conversation_and_its_snapshots(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE", 1000)
    n = 20_000
    rows = [(c, t, "user", f"{t}?") for c, size in ((1, n), (2, n - 1), (3, 1000), (4, 1001)) for t in range(size)]
    got = maximal_conversations(spark.createDataFrame(rows + [(5, 0, "user", "1?")], "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: (r.n_turns, len(r.text)) for r in got.collect()} == \
        {1: (n, sum(len(f"<|user|>\n{t}?<|end|>\n") for t in range(n))), 5: (1, len("<|user|>\n1?<|end|>\n"))}
