import math
import re

import numpy as np
import pytest

from pactum.operators import  qa


def brute_force_windows(rows, max_length=512, stride=128):
    out = []
    for r in rows:
        if r.context is None:
            continue
        begins, ends = qa.token_offsets_of(r.context)
        q = len(qa.token_offsets_of(r.question)[0]) if r.question else 0
        cap = max_length - 4 - q
        if cap - stride <= 0:
            continue
        n = len(begins)
        nw = 1 + max(0, math.ceil((n - cap) / (cap - stride)))
        s = r.answer_starts[0] if r.answer_starts else None
        e = s + len(r.answer_texts[0]) if s is not None and r.answer_texts[0] is not None else None
        for w in range(nw):
            first = w * (cap - stride)
            ntok = min(cap, n - first)
            last = first + ntok - 1
            label = (0, 0)
            if s is not None and e is not None and ntok > 0 and begins[first] <= s and ends[last] >= e:
                st = next((j for j in range(first, last + 1) if begins[j] <= s < ends[j]), first)
                en = next((j for j in range(first, last + 1) if begins[j] < e <= ends[j]), last)
                label = (q + 3 + st - first, q + 3 + en - first)
            out.append((r.article_id, r.para_pos, r.qa_pos, w, first, max(ntok, 0), *label))
    return sorted(out)


def test_window_alignment_rules(spark):
    ctx = "aa bb cc dd"
    # One window holding bb (3, 5) and cc (6, 8): a 503-token question leaves cap = 5... use stride 0 layout.
    rows = [(1, "bb cc", 3), (2, "c", 7), (3, "cc dd", 6), (4, " cc", 5)]
    df = spark.createDataFrame(
        [(i, 0, 0, "q", ctx, [t], [s]) for i, t, s in rows] + [(5, 0, 0, "q", ctx, [], [])],
        "article_id long, para_pos int, qa_pos int, question string, context string, "
        "answer_texts array<string>, answer_starts array<int>")
    # max_length 7 with one question token: cap = 7 - 4 - 1 = 2 tokens, stride 1 -> windows start 0, 1, 2.
    got = {(r.article_id, r.first_token): (r.start_position, r.end_position)
           for r in qa.qa_windows(df, max_length=7, stride=1).collect()}
    pos = 1 + 3  # question tokens + 3
    assert got[(1, 1)] == (pos, pos + 1)          # bb cc inside the window of bb, cc
    assert got[(2, 1)] == (pos + 1, pos + 1)      # 'c' inside cc
    assert got[(3, 1)] == (0, 0)                  # cc dd only partly covered
    assert got[(3, 2)] == (pos, pos + 1)          # covered by the window of cc, dd
    assert got[(4, 1)] == (pos, pos + 1)          # starts in the gap: falls back to the first token
    assert got[(5, 0)] == (0, 0)                  # unanswerable


def test_window_count_rule(spark):
    ctx = " ".join(["w"] * 1428)
    question = " ".join(["q"] * 9)
    df = spark.createDataFrame([(1, 0, 0, question, ctx, [], [])],
                               "article_id long, para_pos int, qa_pos int, question string, context string, "
                               "answer_texts array<string>, answer_starts array<int>")
    sizes = [r.n_tokens for r in qa.qa_windows(df).orderBy("window_pos").collect()]
    assert sizes == [499, 499, 499, 315]


def _toy_contracts(spark):
    # Made-up contract texts for a three-class fit.
    words = {"A": "licence royalty software grant", "B": "supply goods delivery price",
             "C": "agency agent commission territory"}
    rows = []
    for label, vocab in words.items():
        for i in range(6 + (label == "A") * 3):
            w = vocab.split()
            text = " ".join(w[(i + k) % 4] for k in range(3 + i % 3)) + f" common{i % 2} filler"
            rows.append((f"{label}-{i}", text, label))
    return spark.createDataFrame(rows, "filename string, text string, contract_type string")
