"""Personal identifiers, found by pattern and, bootstrapped from those, by context.

Fixed patterns find well-formed mail and IPv4 addresses, card and phone
numbers. Those are the seeds of a graph that links *instances* (the strings
themselves) with *contexts* (the words around them). Strings that only look
roughly like an identifier (a phone number without its country code,
``name (at) host``) hang in the same graph. Scores flow back and forth:

* a context is as credible as the mean score of the different instances it
  surrounds, shrunk towards zero when it has few;
* an instance is credible unless all its contexts are wrong (noisy or).

After a few rounds the loose strings whose score passes a threshold count as
seeds too, and the scoring starts again with the contexts that they support.
When it finds no more, they are reported with the well-formed ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pactum.llm.spans import PERSONAL_KINDS, Span, digest, personal_spans, written
from pactum.llm.storage import stored

ROUNDS = 4
# A context counts from so many different instances that are well-formed or found.
MIN_SEEDS = 3
MIN_SCORE = 0.7

_LOOSE_MAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9.-]*[A-Za-z0-9]")
_LOOSE_IP = re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![0-9A-Za-z:])")
_LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9(][0-9()./\x20-]{5,28}[0-9](?![0-9A-Za-z])")
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 48

_OCCURRENCE = pa.struct([("kind", pa.string()), ("instance", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                         ("seed", pa.bool_()), ("contexts", pa.list_(pa.string()))])
_ARROW = pa.schema([("doc_id", pa.int64()), ("row_key", pa.int64()), *((f"n_{k}", pa.int64()) for k in PERSONAL_KINDS),
                    ("base_sha256", pa.string()), ("spans", pa.string()), ("occurrences", pa.list_(_OCCURRENCE))])
SCHEMA = ("doc_id long, row_key long, " + ", ".join(f"n_{k} long" for k in PERSONAL_KINDS) +
          ", base_sha256 string, spans string, occurrences array<struct<kind: string, instance: string, start: long,"
          " end: long, seed: boolean, contexts: array<string>>>")


def loose_spans(text: str) -> Iterable[Span]:
    """Strings shaped roughly like an identifier."""
    if "@" in text or "at)" in text or "at]" in text:
        for m in _LOOSE_MAIL.finditer(text):
            yield m.start(), m.end(), "email"
    if ":" in text:
        for m in _LOOSE_IP.finditer(text):
            yield m.start(), m.end(), "ip"
    for m in _LOOSE_NUMBER.finditer(text):
        n = sum(map(str.isdigit, m[0]))
        if 7 <= n <= 19:
            yield m.start(), m.end(), "phone" if n < 13 else "card"


def contexts(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, and the word before with the word after."""
    left = _CONTEXT_WORD.findall(text[max(0, start - _CONTEXT_CHARS):start].lower())[-2:]
    right = _CONTEXT_WORD.findall(text[end:end + _CONTEXT_CHARS].lower())[:1]
    return ([" ".join([*left, "_"])] if len(left) == 2 else []) + ([f"{left[-1]} _ {right[0]}"] if left and right else [])


def _occurrences(text: str, base: list[Span]) -> list[dict]:
    taken = sorted((s, e) for s, e, _ in base)
    loose, i = [], 0
    for start, end, kind in sorted(loose_spans(text)):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            loose.append((start, end, kind))
    return [{"kind": k, "instance": text[s:e].lower()[:200], "start": s, "end": e, "seed": seed, "contexts": around}
            for spans, seed in ((base, True), (loose, False)) for s, e, k in spans if (around := contexts(text, s, e))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            text = text.as_py() or ""
            base = personal_spans(text)
            kinds = [k for _, _, k in base]
            spans = written(base)
            rows.append((doc_id, key, *map(kinds.count, PERSONAL_KINDS), digest(spans), spans, _occurrences(text, base)))
        columns = zip(*rows, strict=True) if rows else [[]] * len(_ARROW)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _ARROW.types, strict=True)], schema=_ARROW)


def _row_key() -> Column:
    """A hash of the text: with it, rows that repeat an id keep their own spans."""
    return F.xxhash64("text").alias("row_key")


def _newly_credible(graph: DataFrame, rounds: int, min_seeds: int, min_score: float) -> DataFrame:
    """The instances of ``graph`` that aren't seeds yet and that contexts with enough seeds make credible."""
    nodes = graph.groupBy("kind", "context").agg(F.count_if("seed").alias("seeds"), F.count("*").alias("n")) \
        .where((F.col("seeds") >= min_seeds) & (F.col("seeds") < F.col("n")))
    loose = stored(graph.where(~F.col("seed")).join(nodes, ["kind", "context"]), "pii-loose")
    belief = loose.groupBy("kind", "context").agg((F.first("seeds") / (F.first("n") + 1)).alias("belief"))
    for i in range(rounds):
        if i:
            belief = loose.join(scores, ["kind", "instance"]).groupBy("kind", "context") \
                .agg(((F.first("seeds") + F.sum("score")) / (F.first("n") + 1)).alias("belief"))
        scores = loose.join(belief, ["kind", "context"]).groupBy("kind", "instance") \
            .agg((1 - F.exp(F.sum(F.log1p(-F.col("belief"))))).alias("score"))
    return scores.where(F.col("score") >= min_score).select("kind", "instance")


def credible_instances(edges: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
                       min_score: float = MIN_SCORE) -> DataFrame:
    """The loose instances of ``edges`` (kind, instance, context, seed) that their contexts make credible.

    ``edges`` holds each pair of an instance and a context once. Instances
    found credible become seeds, which may give further contexts enough of
    them, until no more are found. Both kinds of node are scored by grouped
    sums, so a context that surrounds a large part of all instances is summed
    where its rows are.
    """
    # Other contexts can never have enough seeds and an instance besides to judge.
    large = edges.groupBy("kind", "context").agg(F.count("*").alias("n")).where(F.col("n") > min_seeds).drop("n")
    graph = stored(edges.join(large, ["kind", "context"]), "pii-graph")
    found = new = stored(_newly_credible(graph, rounds, min_seeds, min_score), "pii-found")
    while not new.isEmpty():
        seeds = new.withColumn("new", F.lit(True))
        graph = stored(graph.join(seeds, ["kind", "instance"], "left")
                       .withColumn("seed", F.col("seed") | F.col("new").isNotNull()).drop("new"), "pii-graph")
        new = stored(_newly_credible(graph, rounds, min_seeds, min_score), "pii-found")
        found = found.union(new)
    return found


def _found(scanned: DataFrame) -> DataFrame:
    """Per row of the scan that has any: the credible loose spans."""
    seen = scanned.where(F.size("occurrences") > 0).select("doc_id", "row_key", F.inline("occurrences"))
    edges = seen.select("kind", "instance", "seed", F.explode("contexts").alias("context")) \
        .groupBy("kind", "instance", "context").agg(F.max("seed").alias("seed"))
    written_span = F.concat_ws(":", "kind", "start", "end")
    return seen.where(~F.col("seed")).join(credible_instances(edges), ["kind", "instance"]) \
        .groupBy("doc_id", "row_key").agg(F.collect_set(written_span).alias("found"))


def _join_rows(rows: DataFrame, extra: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``extra``, which has each ``doc_id`` and ``row_key`` once."""
    extra = extra.withColumnsRenamed({"doc_id": "_doc_id", "row_key": "_row_key"})
    return rows.join(extra, F.col("doc_id").eqNullSafe(F.col("_doc_id")) &
                     F.col("row_key").eqNullSafe(F.col("_row_key")), "left").drop("_doc_id", "_row_key")


def _in_order(spans: Column) -> Column:
    """Written spans sorted by start, kind and end, joined by commas."""
    part = lambda s, i: F.split(s, ":")[i]
    place = lambda s: F.array_position(F.array(*map(F.lit, PERSONAL_KINDS)), part(s, 0))
    keyed = F.transform(spans, lambda s: F.struct(
        part(s, 1).cast("long").alias("start"), place(s).alias("place"), part(s, 2).cast("long").alias("end"), s.alias("span")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["span"]), ",")


def _with_spans(docs: DataFrame) -> DataFrame:
    """The result of ``find_personal_data`` with the row key."""
    scanned = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row_key(), "text")
                     .mapInArrow(_scan, SCHEMA), "pii-scan")
    base = F.filter(F.split("spans", ","), lambda s: s != "")
    return _join_rows(scanned.drop("occurrences"), _found(scanned)) \
        .withColumn("spans", F.when(F.col("found").isNull(), F.col("spans"))
                    .otherwise(_in_order(F.concat(base, F.col("found"))))).drop("found")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every text of ``docs`` (``doc_id`` and ``text``; other columns are ignored).

    One row per input row, also for repeated rows: the number of well-formed
    identifiers of each kind, a digest of their spans, and all spans with
    those found by context. A null text counts as empty; a null ``doc_id``
    stays null. Texts are read once and never shuffled; only the strings
    found in them and their contexts are.
    """
    return _with_spans(docs).drop("row_key")


def mask(text: str, spans: str) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans count as one."""
    out, done = [], 0
    for span in filter(None, spans.split(",")):
        kind, start, end = span.split(":")
        if int(start) >= done:
            out += [text[done:int(start)], f"[{kind}]"]
        done = max(done, int(end))
    return "".join([*out, text[done:]])


@F.pandas_udf(StringType())
def _masked(text: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([t if not s else mask(t, s) for t, s in zip(text, spans, strict=True)], dtype=object)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the same rows and columns, personal data in ``text`` replaced by its kind.

    Null texts stay null.
    """
    hits = stored(_with_spans(docs).where("spans != ''").select("doc_id", "row_key", F.col("spans").alias("_spans"))
                  .dropDuplicates(["doc_id", "row_key"]), "pii-hits")
    # In a struct, other columns can't clash with the helpers'.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("doc"), _row_key())
    hidden = F.col("doc").withField("text", _masked("text", "_spans"))
    return _join_rows(rows, hits).select(F.when(F.col("_spans").isNull(), F.col("doc")).otherwise(hidden).alias("doc")).select("doc.*")
