import math

from pactum.llm.mixing import copies, mixed_documents


def _targets(sizes):
    """Words per source, sharing the excess out again until no source has more than twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    total, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        shares = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = {s: 2.0 * sizes[s] for s in open_ if shares[s] > 2 * sizes[s]}
        if not above:
            return fixed | shares
        fixed |= above


def test_sources_meet_their_targets(spark):
    docs = [(i, "wörd \t" * (1 + i * 7 % 40), source) for i, source in enumerate(
        ["web"] * 700 + ["books"] * 300 + ["Code"] * 90 + ["ärzte"] * 60 + [None] * 50 + ["few"] * 2)]
    docs += [(2000, None, "web"), (2001, "", "nothing"), (2002, " \x0b", "nothing"), (None, "a b c", "books"), (7, docs[7][1], "web")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, copies int").repartition(5)
    got = copies(df).collect()
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted(
        (d or -1, len([w for w in (t or "").replace("\t", " ").replace("\x0b", " ").split(" ") if w])) for d, t, _ in docs)
    source = {d: s for d, _, s in docs}
    sizes = {s: sum(r.size for r in got if source[r.doc_id] == s) for s in source.values()}
    targets = _targets(sizes)
    for s, size in sizes.items():
        rows = [r for r in got if source[r.doc_id] == s]
        assert all(r.source_size == size and math.isclose(r.target, targets[s], abs_tol=1e-6) for r in rows)
        assert all(r.taken == r.copies * r.size <= 2 * r.size for r in rows)
        # Systematic sampling in order of size is off by less than the longest document.
        assert abs(sum(r.taken for r in rows) - targets[s]) <= max(r.size for r in rows)
    assert sorted(copies(df.repartition(2)).collect(), key=str) == sorted(got, key=str)
    mix = mixed_documents(df)
    assert mix.columns == df.columns and mix.count() == sum(r.copies for r in got)
    assert copies(df.limit(0)).collect() == []
