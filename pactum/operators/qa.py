"""Extractive question answering: training examples, token windows, spans.

Tokens here are maximal runs of non-white-space with 0-based code-point
offsets ``[begin, end)``; a subword tokenizer can replace them as long as
it reports offsets the same way. Tokenising runs once per context in an
Arrow-batched function; windows and answer labels are then computed by
array expressions, O(1) per window, without copying the token arrays into
each window row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pactum.functions.taxonomy import CLAUSE_TYPES, NOT_FOUND
from pactum.functions.text import any_keyword, strip_ws, words
from pactum.operators import splits

# White space as in the Spark expressions: category Z, U+0009-U+000D, U+001C-U+001F, U+0085.
_TOKEN = regex.compile(r"[^\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+")

OFFSETS = T.StructType([
    T.StructField("begins", T.ArrayType(T.IntegerType())),
    T.StructField("ends", T.ArrayType(T.IntegerType())),
])


def token_offsets_of(text: str | None) -> tuple[list[int], list[int]]:
    if text is None:
        return [], []
    begins, ends = [], []
    for m in _TOKEN.finditer(text):
        begins.append(m.start())
        ends.append(m.end())
    return begins, ends


def offsets_with(tokenizer):
    """An offsets column function for a tokenizer backend.

    The backend's ``offsets(texts)`` returns, per text, the code-point
    ``(begins, ends)`` of its tokens (a subword tokenizer reports these
    as offset mappings).
    """
    @F.pandas_udf(OFFSETS)
    def offsets(texts: pd.Series) -> pd.DataFrame:
        pairs = tokenizer().offsets(texts.tolist())
        return pd.DataFrame({"begins": [list(p[0]) for p in pairs], "ends": [list(p[1]) for p in pairs]})
    return offsets


TEXTS_AT_ONCE = 64

LOCATED = T.StructType([
    T.StructField("begins", T.ArrayType(T.IntegerType())),
    T.StructField("ends", T.ArrayType(T.IntegerType())),
    T.StructField("h_qa", T.ArrayType(T.IntegerType())),
    T.StructField("h_ks", T.ArrayType(T.IntegerType())),
    T.StructField("h_ke", T.ArrayType(T.IntegerType())),
])


def locate_answers(offsets_of):
    """Tokenise a paragraph once and place each of its questions' answers.

    For answer start ``s`` and end ``e`` it returns ``ks``, the last token
    with ``begin <= s``, and ``ke``, the first token with ``end >= e``
    (binary searches), so per-window labels need no scan of the tokens.
    """
    @F.pandas_udf(LOCATED)
    def locate(texts: pd.Series, qa: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        out = {"begins": [], "ends": [], "h_qa": [], "h_ks": [], "h_ke": []}
        texts = texts.tolist()
        # Lists of numbers take many times the room of arrays, so few texts have theirs at a time.
        offsets = (pair for lo in range(0, len(texts), TEXTS_AT_ONCE) for pair in offsets_of(texts[lo:lo + TEXTS_AT_ONCE]))
        for (b, e), qas, ss, es in zip(offsets, qa, starts, stops, strict=True):
            b_arr, e_arr = np.asarray(b, dtype=np.int32), np.asarray(e, dtype=np.int32)
            ks, ke = [], []
            for s0, e0 in zip(ss, es):
                if s0 is None or e0 is None or pd.isna(s0) or pd.isna(e0):
                    ks.append(-1)
                    ke.append(-1)
                else:
                    ks.append(int(np.searchsorted(b_arr, s0, side="right")) - 1)
                    ke.append(int(np.searchsorted(e_arr, e0, side="left")))
            out["begins"].append(b_arr)
            out["ends"].append(e_arr)
            out["h_qa"].append([int(x) for x in qas])
            out["h_ks"].append(ks)
            out["h_ke"].append(ke)
        return pd.DataFrame(out)
    return locate


def _whitespace_offsets(texts):
    return [token_offsets_of(t) for t in texts]


def qa_examples(questions: DataFrame, clauses: Sequence[str] = CLAUSE_TYPES) -> DataFrame:
    """Clause questions as training examples.

    ``impossible`` is ``is_impossible``, or whether there are no answers
    when it is null; an impossible example keeps no answers.
    """
    q = questions.where(any_keyword("question", clauses))
    answers = F.coalesce(F.col("answers"), F.array())
    impossible = F.coalesce(F.col("is_impossible"), F.size(answers) == 0)
    empty_s = F.array().cast("array<string>")
    empty_i = F.array().cast("array<int>")
    return q.select(
        "article_id", "para_pos", "qa_pos", "question", "context",
        F.when(impossible, empty_s).otherwise(F.transform(answers, lambda a: a["text"])).alias("answer_texts"),
        F.when(impossible, empty_i).otherwise(F.transform(answers, lambda a: a["answer_start"])).alias("answer_starts"))


def split_examples(examples: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 split by the seeded hash of ``article_id:para_pos:qa_pos``."""
    return splits.hashed_holdout(examples, ["article_id", "para_pos", "qa_pos"], fraction, seed)


def qa_windows(examples: DataFrame, max_length: int = 512, stride: int = 128, specials: int = 4,
               keep: Sequence[str] = (), tokenizer=None) -> DataFrame:
    """Overlapping context windows with answer start and end labels.

    The layout is ``<s> question </s></s> context </s>``: a window holds
    ``cap = max_length - specials - q`` context tokens and window ``w``
    starts at context token ``w * (cap - stride)``. Context token ``j``
    sits at position ``q + 3 + j - first_token``. Only the first answer
    labels a window; an answer the window does not fully cover, or no
    answer at all, gives ``(0, 0)``. ``tokenizer`` (a backend with
    ``offsets``) replaces the white-space tokens of question and context.
    """
    if tokenizer is None:
        q = F.size(words("question"))
        offsets_of = _whitespace_offsets
    else:
        q = F.size(offsets_with(tokenizer)("question").getField("begins"))

        def offsets_of(texts):
            return tokenizer().offsets(texts)
    with_ctx = examples.where(F.col("context").isNotNull())
    rows = with_ctx.select(
        "article_id", "para_pos", "qa_pos", *keep, q.alias("q"),
        F.get("answer_starts", 0).alias("s"),
        (F.get("answer_starts", 0) + F.length(F.get("answer_texts", 0))).alias("e"))
    # A paragraph carries many questions: tokenise each context once, place all its answers there.
    per_para = rows.groupBy("article_id", "para_pos").agg(
        F.collect_list(F.struct("qa_pos", "s", "e")).alias("qs"))
    paras = with_ctx.select("article_id", "para_pos", "context").dropDuplicates(["article_id", "para_pos"]) \
        .join(per_para, ["article_id", "para_pos"])
    located = paras.select("article_id", "para_pos", locate_answers(offsets_of)(
        "context", F.col("qs.qa_pos"), F.col("qs.s"), F.col("qs.e")).alias("o"))
    base = rows.join(located, ["article_id", "para_pos"])
    b, e_ = F.col("o.begins"), F.col("o.ends")
    n = F.size(b)
    cap = F.lit(max_length - specials) - F.col("q")
    step = cap - stride
    n_windows = F.lit(1) + F.greatest(F.lit(0), F.ceil((n - cap) / step).cast("int"))
    s, e = F.col("s"), F.col("e")
    slot = F.array_position(F.col("o.h_qa"), F.col("qa_pos")).cast("int")
    ks = F.element_at(F.col("o.h_ks"), slot)
    ke = F.element_at(F.col("o.h_ke"), slot)
    prepared = base.where(step > 0).select(
        "article_id", "para_pos", "qa_pos", *keep, "q", "o", "s", "e",
        cap.alias("cap"), step.alias("step"), n_windows.alias("nw"), ks.alias("ks"), ke.alias("ke"))

    def window(w: Column) -> Column:
        first = w * F.col("step")
        ntok = F.least(F.col("cap"), F.size(b) - first)
        last = first + ntok - 1
        has = F.col("s").isNotNull() & F.col("e").isNotNull() & (ntok > 0)
        covered = has & (F.get(b, first) <= s) & (F.get(e_, last) >= e)
        ks_in = (F.col("ks") >= first) & (F.col("ks") <= last) & (F.get(e_, F.col("ks")) > s)
        ke_in = (F.col("ke") >= first) & (F.col("ke") <= last) & (F.get(b, F.col("ke")) < e)
        start_tok = F.when(ks_in, F.col("ks")).otherwise(first)
        end_tok = F.when(ke_in, F.col("ke")).otherwise(last)
        pos = F.col("q") + 3 - first
        return F.struct(
            w.alias("window_pos"), first.alias("first_token"), F.greatest(ntok, F.lit(0)).alias("n_tokens"),
            F.when(covered, pos + start_tok).otherwise(0).alias("start_position"),
            F.when(covered, pos + end_tok).otherwise(0).alias("end_position"))

    windows = F.transform(F.sequence(F.lit(0), F.col("nw") - 1), window)
    return prepared.select("article_id", "para_pos", "qa_pos", *keep, F.inline(windows)).select(
        "article_id", "para_pos", "qa_pos", *keep, F.col("window_pos").cast("int"),
        F.col("first_token").cast("int"), F.col("n_tokens").cast("int"),
        F.col("start_position").cast("int"), F.col("end_position").cast("int"))


def decode_spans(scored: DataFrame) -> DataFrame:
    """Turn start and end scores per window position into answer text.

    Input rows carry ``start_logits``/``end_logits`` over the window's
    positions, ``q`` (question tokens), the question and context token
    offsets (``q_begins``/``q_ends``, ``c_begins``/``c_ends`` of the
    window's context tokens) and the two texts. Start and end are
    independent argmaxes. ``end < start``, both 0, or an empty stripped
    text give NOT FOUND; otherwise the covered question and context
    tokens are sliced from their texts by offset and joined.
    """
    st = F.array_position("start_logits", F.array_max("start_logits")).cast("int") - 1
    en = F.array_position("end_logits", F.array_max("end_logits")).cast("int") - 1
    d = scored.withColumn("_s", st).withColumn("_e", en)
    q = F.col("q")
    # Question tokens sit at positions 1..q, context tokens at q+3...
    qs, qe = F.greatest(F.col("_s"), F.lit(1)) - 1, F.least(F.col("_e"), q) - 1
    cs, ce = F.greatest(F.col("_s"), q + 3) - (q + 3), F.least(F.col("_e"), q + 2 + F.size("c_begins")) - (q + 3)

    def piece(text, begins, ends, lo, hi):
        return F.when(lo <= hi, F.substring(F.col(text), F.get(F.col(begins), lo) + 1,
                                            F.get(F.col(ends), hi) - F.get(F.col(begins), lo)))

    joined = F.concat_ws(" ", piece("question", "q_begins", "q_ends", qs, qe),
                         piece("context", "c_begins", "c_ends", cs, ce))
    text = strip_ws(joined)
    answer = (F.when((F.col("_e") < F.col("_s")) | ((F.col("_s") == 0) & (F.col("_e") == 0)), F.lit(NOT_FOUND))
              .when(F.length(text) == 0, F.lit(NOT_FOUND)).otherwise(text))
    return d.withColumn("answer", answer).drop("_s", "_e")
