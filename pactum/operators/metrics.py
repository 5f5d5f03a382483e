"""Classification metrics as grouped aggregations.

Per-label counts come from two partial aggregations (by truth and by
prediction) joined on the label, so no confusion matrix or label list is
ever collected. Labels are the union of truth and predicted values, and
each ratio with a zero denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_scores(df: DataFrame, keys: Sequence[str], truth: str = "contract_type",
                 pred: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per group and label."""
    keys = list(keys)
    by_truth = df.groupBy(*keys, F.col(truth).alias("label")).agg(
        F.count("*").alias("support"), F.sum((F.col(truth) == F.col(pred)).cast("long")).alias("tp"))
    by_pred = df.groupBy(*keys, F.col(pred).alias("label")).agg(F.count("*").alias("n_pred"))
    j = by_truth.join(by_pred, [*keys, "label"], "full_outer")
    tp = F.coalesce("tp", F.lit(0))
    support = F.coalesce("support", F.lit(0))
    n_pred = F.coalesce("n_pred", F.lit(0))
    return j.select(
        *keys, "label",
        F.coalesce(F.try_divide(tp, n_pred), F.lit(0.0)).cast("double").alias("precision"),
        F.coalesce(F.try_divide(tp, support), F.lit(0.0)).cast("double").alias("recall"),
        F.coalesce(F.try_divide(2 * tp, support + n_pred), F.lit(0.0)).cast("double").alias("f1"),
        support.cast("long").alias("support"))


def macro_f1(df: DataFrame, keys: Sequence[str], truth: str = "contract_type", pred: str = "predicted") -> DataFrame:
    s = label_scores(df, keys, truth, pred)
    return s.groupBy(*keys).agg(F.count("*").alias("n_labels"), F.avg("f1").alias("macro_f1"))


def accuracy(df: DataFrame, keys: Sequence[str], truth: str = "contract_type", pred: str = "predicted") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("n"), F.avg((F.col(truth) == F.col(pred)).cast("double")).alias("accuracy"))


def classification_report(df: DataFrame, keys: Sequence[str], truth: str = "contract_type",
                          pred: str = "predicted") -> DataFrame:
    """Per-label rows plus 'macro avg' and support-weighted 'weighted avg' rows.

    Without ``keys`` the two average rows are there even when nothing was scored, all zero.
    """
    keys = list(keys)
    s = label_scores(df, keys, truth, pred)
    total = F.sum("support")

    def weighted(c: str):
        return F.coalesce(F.try_divide(F.sum(F.col(c) * F.col("support")), total), F.lit(0.0))

    avgs = s.groupBy(*keys).agg(
        *[F.coalesce(F.avg(c), F.lit(0.0)).alias(a) for c, a in (("precision", "m_p"), ("recall", "m_r"), ("f1", "m_f"))],
        weighted("precision").alias("w_p"), weighted("recall").alias("w_r"), weighted("f1").alias("w_f"),
        F.coalesce(total, F.lit(0)).cast("long").alias("support"))
    macro = avgs.select(*keys, F.lit("macro avg").alias("label"), F.col("m_p").alias("precision"),
                        F.col("m_r").alias("recall"), F.col("m_f").alias("f1"), "support")
    weighted_rows = avgs.select(*keys, F.lit("weighted avg").alias("label"), F.col("w_p").alias("precision"),
                                F.col("w_r").alias("recall"), F.col("w_f").alias("f1"), "support")
    return s.unionByName(macro).unionByName(weighted_rows)


def confusion(df: DataFrame, keys: Sequence[str], truth: str = "contract_type", pred: str = "predicted") -> DataFrame:
    return df.groupBy(*keys, truth, pred).agg(F.count("*").alias("n"))
