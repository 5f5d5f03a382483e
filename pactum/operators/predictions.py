"""Reducing model-output logs: latest attempts and the substring judge.

The logs are append-only and written at least once, so every reduction
treats rows sharing an id as one row and picks "latest" rows with a
``max`` over an ordered struct: a partial aggregate that needs no window
and no sort of a whole group, however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactum.functions.taxonomy import NOT_FOUND, UNKNOWN_TYPE
from pactum.functions.text import strip_ws


def latest_clause_answers(preds: DataFrame) -> DataFrame:
    """One row per ``(run_id, model, qa_id)``: its chosen attempt.

    The chosen attempt is the latest 'ok' one (ties by larger
    ``prediction_id``), else the latest of any status. ``attempts``
    counts distinct prediction ids, so repeated writes count once.
    """
    is_ok = (F.col("status") == "ok")
    chosen = F.max(F.struct(is_ok.alias("ok"), "created_at", "prediction_id", "predicted", "status"))
    g = preds.groupBy("run_id", "model", "qa_id").agg(
        chosen.alias("c"), F.count_distinct("prediction_id").alias("attempts"))
    return g.select("run_id", "model", "qa_id", F.col("c.prediction_id").alias("prediction_id"),
                    F.col("c.predicted").alias("predicted"), F.col("c.status").alias("status"),
                    F.col("c.created_at").alias("created_at"), "attempts")


def is_correct(gold: Column, predicted: Column, strict: bool = False) -> Column:
    """The substring judge of an extracted clause.

    For a NOT FOUND gold answer, the upper-cased prediction must contain
    NOT FOUND. Otherwise the stripped gold must occur in the prediction or
    the stripped prediction in the gold, case-sensitively; so an empty
    prediction is correct for any real gold unless ``strict``. A null gold
    gives null.
    """
    real = predicted.contains(strip_ws(gold)) | gold.contains(strip_ws(predicted))
    if strict:
        real = real & (F.length(strip_ws(predicted)) > 0)
    return (F.when(gold.isNull(), F.lit(None).cast("boolean"))
            .when(gold == NOT_FOUND, F.upper(predicted).contains(NOT_FOUND))
            .otherwise(real))


def is_quote(predicted: Column) -> Column:
    """Whether an answer quotes something: it has visible text and doesn't say NOT FOUND."""
    return F.coalesce((strip_ws(predicted) != "") & ~F.upper(predicted).contains(NOT_FOUND), F.lit(False))


def best_windows(windows: DataFrame) -> DataFrame:
    """One answer per ``(run_id, qa_id)`` from a reader's scores on every window of the context.

    A window's answer runs from its best start to its best end; the window
    with the highest sum of both scores wins. Repeated window ids are copies.
    """
    def best(scores: str) -> tuple[Column, Column]:
        top = F.array_max(F.filter(scores, lambda s: s.isNotNull() & ~F.isnan(s)))
        return top.cast("double"), F.array_position(scores, top).cast("int") - 1

    (start_score, start), (end_score, end) = best("start_scores"), best("end_scores")
    spans = windows.dropDuplicates(["window_id"]).select(
        "run_id", "qa_id", "window_id", "window_pos", "pieces", (start_score + end_score).alias("score"),
        start.alias("start"), end.alias("end"))
    some = (F.col("end") >= F.col("start")) & (F.col("end") > 0)
    text = F.when(some, strip_ws(F.array_join(F.slice("pieces", F.col("start") + 1, F.col("end") - F.col("start") + 1), "")))
    spans = spans.withColumn("text", text)
    found = F.when(F.col("text") != "", F.struct("score", (-F.col("window_pos")).alias("pos"), (-F.col("window_id")).alias("id"), "text"))
    return spans.groupBy("run_id", "qa_id").agg(F.max(found).alias("w")).select(
        "run_id", "qa_id", F.coalesce("w.text", F.lit(NOT_FOUND)).alias("predicted"),
        (-F.col("w.pos")).alias("window_pos"), "w.score")


def first_occurrence_by_qa(tagged: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per ``qa_id``: the first by (source_file, article_pos, para_pos, qa_pos)."""
    place = ["source_file", "article_pos", "para_pos", "qa_pos"]
    first = F.min(F.struct(*place, *[c for c in cols if c not in place]))
    g = tagged.where(F.col("qa_id").isNotNull()).groupBy("qa_id").agg(first.alias("f"))
    return g.select("qa_id", *[F.col(f"f.{c}").alias(c) for c in cols])


def judge_answers(latest: DataFrame, gold_by_qa: DataFrame, strict: bool = False) -> DataFrame:
    """Judge each latest 'ok' answer against its question's gold answer."""
    ok = latest.where(F.col("status") == "ok")
    j = ok.join(gold_by_qa, "qa_id")
    predicted = F.coalesce(F.col("predicted"), F.lit(""))
    return j.select("run_id", "model", "qa_id", "clause", "gold", predicted.alias("predicted"),
                    is_correct(F.col("gold"), predicted, strict).alias("correct"))


def accuracy_table(judged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pairs, correct pairs and accuracy per group of non-null judgements."""
    j = judged.where(F.col("correct").isNotNull())
    return (j.groupBy(*keys)
            .agg(F.count("*").alias("n_pairs"), F.sum(F.col("correct").cast("long")).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_pairs")))


def side_by_side(judged: DataFrame, models: dict[str, str], all_label: str = "ALL") -> DataFrame:
    """Accuracy of each named model per ``(run_id, clause)`` and over all clauses.

    ``models`` maps an output column to a model name. Each row is counted
    under its clause and under ``all_label`` in one pass (no second scan
    and no union); a model without rows in a group gives null.
    """
    j = judged.where(F.col("correct").isNotNull() & F.col("model").isin(list(models.values())))
    j = j.select("run_id", "model", F.col("correct").cast("double").alias("c"),
                 F.explode(F.array("clause", F.lit(all_label))).alias("clause"))
    return j.groupBy("run_id", "clause").agg(
        *[F.avg(F.when(F.col("model") == m, F.col("c"))).alias(col) for col, m in models.items()])


def missed_pairs(judged: DataFrame) -> DataFrame:
    """Questions of a run that some model answered wrongly, with those models."""
    g = judged.groupBy("run_id", "qa_id").agg(
        F.max("clause").alias("clause"), F.max("gold").alias("gold"),
        F.array_sort(F.collect_set(F.when(F.col("correct") == F.lit(False), F.col("model")))).alias("missed_by"),
        F.count("correct").alias("n_judged"))
    return g.where(F.size("missed_by") > 0).select("run_id", "qa_id", "clause", "gold", "missed_by", "n_judged")


def run_health(preds: DataFrame) -> DataFrame:
    """Attempts, failures, retries, null replies and unresolved questions per run and model."""
    attempts = preds.dropDuplicates(["prediction_id"])
    ok = F.col("status") == "ok"
    per_q = attempts.groupBy("run_id", "model", "qa_id").agg(
        F.count("*").alias("attempts"),
        F.sum((~ok).cast("long")).alias("failed"),
        F.sum((ok & F.col("predicted").isNull()).cast("long")).alias("null_replies"),
        F.max(ok.cast("int")).alias("has_ok"))
    return per_q.groupBy("run_id", "model").agg(
        F.count("*").alias("n_questions"), F.sum("attempts").alias("n_attempts"),
        F.sum("failed").alias("n_failed"), F.sum((F.col("attempts") > 1).cast("long")).alias("n_retried"),
        F.sum("null_replies").alias("n_null_replies"),
        F.sum((F.col("has_ok") == 0).cast("long")).alias("n_unresolved"))


def latency_quantiles(preds: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 95th percentile latency per model.

    ``percentile_approx`` merges per-partition sketches, so a model with
    most of the rows is summarised without a global sort; its rank error
    is at most ``1 / accuracy``.
    """
    lat = preds.dropDuplicates(["prediction_id"]).where(F.col("latency_ms").isNotNull())
    return lat.groupBy("model").agg(
        F.count("*").alias("n"),
        F.percentile_approx("latency_ms", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("latency_ms", 0.95, accuracy).cast("int").alias("p95"))


def latest_type_answers(preds: DataFrame, truth: DataFrame) -> DataFrame:
    """Each classifier's latest prediction per truth contract, judged exactly."""
    t = truth.select("filename", "contract_type")
    j = preds.join(t, "filename")
    latest = F.max(F.struct("scored_at", "prediction_id", "predicted_type"))
    g = j.groupBy("run_id", "model", "filename", "contract_type").agg(latest.alias("p"))
    predicted = F.coalesce(F.col("p.predicted_type"), F.lit(UNKNOWN_TYPE))
    return g.select("run_id", "model", "filename", "contract_type", predicted.alias("predicted"),
                    (predicted == F.col("contract_type")).alias("correct"))


def common_rows(latest: DataFrame) -> DataFrame:
    """Rows of filenames that every model of their run has scored."""
    per_file = latest.groupBy("run_id", "filename").agg(F.count("*").alias("m"))
    per_run = latest.groupBy("run_id").agg(F.count_distinct("model").alias("n_models"))
    common = per_file.join(per_run, "run_id").where(F.col("m") == F.col("n_models")).select("run_id", "filename")
    return latest.join(common, ["run_id", "filename"], "left_semi")
