"""Fine-tuning metric logs: final values per epoch, best epochs, resumes.

A resumed run logs an epoch again with later timestamps, so the value of
``(run_id, epoch, metric)`` is its latest row by ``(logged_at, log_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ["loss", "eval_loss", "eval_accuracy", "eval_macro_f1"]


def _clean(v):
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def final_values(log: DataFrame) -> DataFrame:
    """One row per ``(run_id, model, epoch, metric)`` with its latest value (NaN as null)."""
    latest = F.max(F.struct("logged_at", "log_id", "value", "step"))
    g = log.groupBy("run_id", "model", "epoch", "metric").agg(latest.alias("v"))
    return g.select("run_id", "model", "epoch", "metric", _clean(F.col("v.value")).alias("value"))


def best_epochs(log: DataFrame, maximise: dict[str, str] | None = None, default_metric: str = "eval_loss") -> DataFrame:
    """Each run's best epoch; ties go to the earliest epoch.

    ``maximise`` maps a model name to a metric to maximise (by default the
    encoder classifier maximises macro F1); other runs minimise
    ``default_metric``.
    """
    maximise = {"type-encoder": "eval_macro_f1"} if maximise is None else maximise
    v = final_values(log)
    target = F.lit(default_metric)
    up = F.lit(False)
    for model, metric in maximise.items():
        target = F.when(F.col("model") == model, F.lit(metric)).otherwise(target)
        up = F.when(F.col("model") == model, F.lit(True)).otherwise(up)
    cand = v.where((F.col("metric") == target) & F.col("value").isNotNull())
    score = F.when(up, F.col("value")).otherwise(-F.col("value"))
    best = F.max(F.struct(score.alias("s"), (-F.col("epoch")).alias("ne"), "epoch", "value"))
    g = cand.groupBy("run_id", "model").agg(best.alias("b"))
    return g.select("run_id", "model", F.col("b.epoch").alias("best_epoch"), F.col("b.value").alias("best_value"))


def curves(log: DataFrame) -> DataFrame:
    """One row per ``(run_id, epoch)`` with the latest value of each metric and step.

    Every metric is picked in the same aggregation (a conditional ``max``
    over an ordered struct), so there is no pivot pass and no join.
    """
    order = ["logged_at", "log_id"]
    aggs = [F.max(F.struct(*order, "step")).getField("step").alias("step")]
    for m in METRICS:
        picked = F.max(F.when(F.col("metric") == m, F.struct(*order, "value"))).getField("value")
        aggs.append(_clean(picked).alias(m))
    return log.groupBy("run_id", "epoch").agg(*aggs)


def resumed(log: DataFrame) -> DataFrame:
    """Runs that logged an epoch more than once, and when they resumed.

    A pair's first row is a partial ``min`` over ``(logged_at, log_id)``;
    the later rows are found by joining back, so no pair is sorted whole.
    """
    rows = log.dropDuplicates(["log_id"])
    pair = ["run_id", "epoch", "metric"]
    firsts = rows.groupBy(*pair).agg(F.min(F.struct("logged_at", "log_id")).alias("f"), F.count("*").alias("n"))
    later = rows.join(firsts.where(F.col("n") > 1), pair).where(F.col("log_id") != F.col("f.log_id"))
    repeated = later.groupBy("run_id").agg(
        F.array_sort(F.collect_set("epoch")).alias("repeated_epochs"), F.min("logged_at").alias("resumed_at"))
    runs = rows.groupBy("run_id").agg(F.max("model").alias("model"), F.max("epoch").alias("last_epoch"))
    return repeated.join(runs, "run_id").select("run_id", "model", "repeated_epochs", "last_epoch", "resumed_at")
