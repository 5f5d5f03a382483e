"""Operators that run user-supplied neural models in Arrow batches.

Token ids come from a tokenizer backend; padding, truncation and decoding
of labels stay in Spark expressions. Each task builds its model once and
scores batches of ``batch_size`` rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pactum.functions.text import argmax
from pactum.operators import qa

CLS_ID, PAD_ID, SEP_ID = 0, 1, 2
_SPACE = re.compile(r"\s")
ROWS_AT_ONCE = 256


def first_ids(tokenizer, texts: list[str | None], n: int) -> list[list[int]]:
    """The first ``n`` ids of each text, from as much of its beginning as that takes.

    A beginning ends before white space, so it holds whole words; the
    tokenizer must treat words apart from those after them, as all that
    split texts at white space do. Beginnings that are too short grow fourfold.
    """
    texts = [t or "" for t in texts]
    out: list[list[int]] = [[] for _ in texts]
    left, size = list(range(len(texts))), 8 * n
    while left:
        heads = []
        for i in left:
            cut = _SPACE.search(texts[i], size)
            heads.append(texts[i][:cut.start()] if cut else texts[i])
        for i, ids in zip(left, tokenizer.encode(heads)):
            out[i] = ids[:n]
        left = [i for i, head in zip(left, heads) if len(out[i]) < n and len(head) < len(texts[i])]
        size *= 4
    return out


def token_ids(df: DataFrame, text_col: str, tokenizer: Callable, out_col: str = "ids",
              max_tokens: int | None = None) -> DataFrame:
    """Replace ``text_col`` by the tokenizer's ids (the first ``max_tokens`` when given); texts don't leave the tasks' Python."""
    schema = T.StructType([f for f in df.schema.fields if f.name != text_col] + [T.StructField(out_col, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tok = tokenizer()
        for pdf in batches:
            texts = pdf[text_col].tolist()
            ids = tok.encode(texts) if max_tokens is None else first_ids(tok, texts, max_tokens)
            yield pdf.drop(columns=text_col).assign(**{out_col: ids})
    return df.mapInPandas(run, schema)


def tokenize_heads(docs: DataFrame, tokenizer: Callable, max_length: int = 512, text_col: str = "text",
                   keep: tuple[str, ...] = ("filename",)) -> DataFrame:
    """``[CLS] first tokens [SEP]`` padded to ``max_length``, with its attention mask."""
    ids = token_ids(docs.select(*keep, text_col), text_col, tokenizer, "ids", max_length - 2)
    head = F.col("ids")
    n = F.size(head) + 2
    pad = F.lit(max_length) - n
    return ids.select(
        *keep,
        F.concat(F.array(F.lit(CLS_ID)), head, F.array(F.lit(SEP_ID)), F.array_repeat(F.lit(PAD_ID), pad))
        .alias("input_ids"),
        F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), pad)).alias("attention_mask"))


def classify(heads: DataFrame, encoder: Callable, labels: DataFrame, batch_size: int = 16,
             label_col: str = "contract_type") -> DataFrame:
    """Score token heads with an encoder and decode the argmax label id.

    ``labels`` is the label dictionary ``(label_col, label_id)``, a bounded
    table that is broadcast into the decoding join.
    """
    schema = T.StructType(heads.schema.fields + [T.StructField("scores", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = encoder()
        for pdf in batches:
            out = []
            for start in range(0, len(pdf), batch_size):
                ids = np.stack(pdf["input_ids"].iloc[start:start + batch_size].to_numpy())
                out.extend(np.asarray(model.scores(ids), dtype=np.float64).tolist())
            yield pdf.assign(scores=out)
    scored = heads.mapInPandas(run, schema).withColumn("label_id", argmax("scores"))
    names = F.broadcast(labels.select(F.col(label_col).alias("predicted_type"), "label_id"))
    return scored.join(names, "label_id", "left").drop("label_id")


def _subwords(tokenizer, text: str, begins: list[int], ends: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Every token of the words at the given offsets, each with its word's offsets."""
    ids, b, e = [], [], []
    for begin, end, word in zip(begins, ends, tokenizer.encode([text[x:y] for x, y in zip(begins, ends)])):
        word = word or [PAD_ID]
        ids += word
        b += [begin] * len(word)
        e += [end] * len(word)
    return ids, b, e


def reader_scores(pairs: DataFrame, tokenizer: Callable, reader: Callable, max_length: int = 512,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Start and end scores of an extractive reader on each pair's first window.

    The window is ``<s> question </s></s> context </s>`` with as many
    context tokens as fit in ``max_length``; the token offsets of the
    question and of the window's context tokens come along for decoding.
    """
    fields = [T.StructField(c, pairs.schema[c].dataType) for c in ("article_id", "para_pos", "qa_pos", *keep)]
    schema = T.StructType(fields + [
        T.StructField("question", T.StringType()), T.StructField("context", T.StringType()),
        T.StructField("q", T.IntegerType()),
        *[T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("q_begins", "q_ends", "c_begins", "c_ends")],
        T.StructField("start_logits", T.ArrayType(T.DoubleType())),
        T.StructField("end_logits", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tok, model = tokenizer(), reader()
        # The scores of a window take more room than its text, so few rows have theirs at a time.
        for pdf in (pdf.iloc[lo:lo + ROWS_AT_ONCE] for pdf in batches for lo in range(0, len(pdf), ROWS_AT_ONCE)):
            rows = []
            for r in pdf.itertuples(index=False):
                q_ids, qb, qe = _subwords(tok, r.question, *qa.token_offsets_of(r.question))
                cb, ce = qa.token_offsets_of(r.context)
                q = len(qb)
                cap = max(0, max_length - 4 - q)
                # A word has a token at least, so no more words than tokens can fit.
                c_ids, cb, ce = _subwords(tok, r.context, cb[:cap], ce[:cap])
                c_ids, cb, ce = c_ids[:cap], cb[:cap], ce[:cap]
                ids = [CLS_ID, *q_ids, SEP_ID, SEP_ID, *c_ids, SEP_ID]
                start, end = model.spans(np.array(ids), q)
                rows.append({**{c: getattr(r, c) for c in ("article_id", "para_pos", "qa_pos", *keep)},
                             "question": r.question, "context": r.context, "q": q,
                             "q_begins": qb, "q_ends": qe, "c_begins": cb, "c_ends": ce,
                             "start_logits": list(map(float, start)), "end_logits": list(map(float, end))})
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])
    cols = ["article_id", "para_pos", "qa_pos", *keep, "question", "context"]
    return pairs.select(*cols).mapInPandas(run, schema)
