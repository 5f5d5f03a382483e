import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pactum.llm.personal_data import find_personal_data, mask, mask_personal_data
from pactum.llm.spans import PERSONAL_KINDS, digest, passes_luhn, personal_spans

# All addresses and numbers below are made up for the tests.

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    """The patterns as they are stated, with no shortcuts."""
    out = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255 \
                    or kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits) \
                    or kind == "phone" and 10 <= len(digits) <= 15:
                out.append((m.start(), place, m.end()))
    return [(s, e, PERSONAL_KINDS[p]) for s, p, e in sorted(out)]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "b.c", "1", "255", "256", "0", " ", "-", "+1", "(", ")", "4111 1111",
                                 "1111", "+", "555", "é", "\n", "%", "007", "1.2.3.4"]), max_size=16).map("".join))
def test_well_formed_spans_equal_the_stated_patterns(text):
    assert personal_spans(text) == _plain(text)


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "+1" + "(" * 300_000):
        assert len(personal_spans(text)) <= 40_000


WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def test_contexts_of_known_numbers_reveal_unknown_ones(spark):
    known = [(i, f"{WORDS[i]} please call me +1 (415) 555-01{i:02d} any time") for i in range(8)]
    rows = [*known, (20, "so call me 415 555 0199 tonight"), (21, "the lot 415 555 0188 was sold"),
            (22, None), (23, ""), (None, "call me 415 555 0177 now"), (20, "so call me 415 555 0199 tonight")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_personal_data(df).collect()}
    assert find_personal_data(df).count() == len(rows)
    assert got[20].spans == "phone:11:23" and got[None].spans == "phone:8:20"
    assert got[20].base_sha256 == digest("") and got[20].n_phone == 0
    assert got[21].spans == got[22].spans == got[23].spans == ""
    assert got[0].spans == "phone:21:38" and got[0].n_phone == 1 and got[0].base_sha256 == digest("phone:21:38")
    masked = mask_personal_data(df)
    assert masked.columns == df.columns and masked.count() == len(rows)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[20] == "so call me [phone] tonight" and texts[21] == rows[9][1] and texts[22] is None
    assert find_personal_data(df.limit(0)).collect() == [] and mask_personal_data(df.limit(0)).collect() == []


def test_found_numbers_reveal_others_in_new_contexts(spark):
    rows = [(i, f"{WORDS[i]} please call me +1 (415) 555-01{i:02d} any time") for i in range(8)]
    # Each step's numbers also stand in the next step's context, which holds no well-formed one.
    steps = ["please call me {} any", "they should ring us {} today", "the night desk line {} answers", "our front office has {} listed"]
    for step, (before, after) in enumerate(zip(steps, steps[1:])):
        rows += [(100 * step + 10 + 2 * i + j, text.format(f"415 555 {step + 2}1{i:02d}"))
                 for i in range(6) for j, text in enumerate((before, after))]
    rows += [(900, steps[-1].format("415 555 9100")), (901, "the lot number was {} then".format("415 555 9200"))]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[900] == "phone:21:33" and got[901] == ""
    assert all(got[i] for i, _ in rows if i != 901)


def test_overlapping_spans_are_masked_as_one():
    assert mask("ab 1.2.3.4567 cd", "ip:3:10,card:5:13") == "ab [ip] cd"
