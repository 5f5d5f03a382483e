import hashlib
import heapq
import itertools
import random
import re

import pytest

from pactum.llm import turn_repair as T

# The chat turns are made up for the test.


def _cheapest(turns):
    """Audit and mended turns by trying edits in order of cost and letters, without tables."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, out = heapq.heappop(queue)
        # The last two speakers and whether there are more decide all that may follow.
        key = i, roles[-2:], len(roles) > 2
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        if key in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add(key)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", i, roles + role[0], (*out, (role, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, roles + (role[:1] or "?"), (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 2, audit + "R", i + 1, roles + new[0], (*out, (new, text))))


def _expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns, seen = [], set()
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, audit, out = _cheapest(turns)
    faults = [f for _, _, f in turns]
    initials = [r[:1] for r, _, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest() if out else None)


def test_tables_give_the_cheapest_edits_of_all_short_conversations():
    kinds = {s: ({"?": "tool", "s": "system", "u": "user", "a": "assistant"}[r], "", {"none": None, "delete": "blank"}.get(f, f))
             for s, (r, f) in T.SYMBOLS.items()}
    rng = random.Random(1)
    samples = ["", *T.SYMBOLS, *map("".join, itertools.product(T.SYMBOLS, repeat=2)),
               *("".join(rng.choices(list(T.SYMBOLS), k=rng.randint(3, 14))) for _ in range(1500))]
    for symbols in samples:
        cost, edits = T.mend(symbols)
        assert (cost, "".join(letter for _, letter, _ in edits)) == _cheapest([kinds[s] for s in symbols])[:2], symbols


@pytest.mark.parametrize("piece", [4, 1 << 16])
def test_repair_equals_a_search_over_all_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(T, "PIECE", piece)
    rng = random.Random(2)
    texts = ["Hello.", "Why? ", "Grüße", "so it goes", "", " \t\x0b", "\xa0", None, "yes!\n"]
    logs = {c: [(rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                 rng.choice(texts)) for _ in range(rng.randint(1, 12))] for c in range(150)}
    logs[999] = [(i, ("user", "assistant")[i % 2], f"{i // 7}.") for i in range(400)]
    rows = [(c, *turn, "x") for c, turns in logs.items() for turn in turns] + [(None, 1, "user", "nobody's", "x")]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    audits, turns = T.repair_conversations(df)
    digests = {r.conv_id: r.sha256 for r in T.conversation_digests(turns).collect()}
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id)) for r in audits.collect()}
    assert got == {c: _expected(turns) for c, turns in logs.items()}


def test_no_messages(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits, turns = T.repair_conversations(empty)
    assert audits.collect() == T.conversation_digests(turns).collect() == []
