"""Search request log: normalised questions, lateness, daily and hot counts.

The log is delivered at least once, so requests are counted by distinct
``request_id``. One question may be a large share of all rows; every
count here is a partially aggregated group-by, which absorbs such a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactum.functions.text import normalise_ws


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (repeated deliveries are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def with_norm(requests: DataFrame) -> DataFrame:
    """Add ``norm``: the question lower-cased with white space collapsed and stripped."""
    return requests.withColumn("norm", normalise_ws("question"))


def hot_questions(requests: DataFrame, top: int = 20) -> DataFrame:
    reqs = distinct_requests(requests)
    total = reqs.select(F.count("*")).scalar()
    normed = with_norm(reqs).where(F.col("norm").isNotNull() & (F.col("norm") != ""))
    g = normed.groupBy("norm").agg(
        F.count("*").alias("n_requests"), F.count_distinct("session_id").alias("n_sessions"),
        F.min("asked_at").alias("first_asked_at"))
    return (g.orderBy(F.col("n_requests").desc(), F.col("norm")).limit(top)
            .withColumn("share", F.col("n_requests") / total))


def late_requests(requests: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    reqs = distinct_requests(requests)
    delay = (F.unix_micros("received_at") - F.unix_micros("asked_at")) / F.lit(1_000_000.0)
    return (reqs.select("request_id", "asked_at", "received_at", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > max_delay_seconds))


def daily_distinct_questions(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact requests and HyperLogLog++ distinct questions per UTC day.

    Repeated deliveries are dropped first (they are copies), so the exact
    request count is a plain count in the same pass as the sketch.

    The sketch's relative standard deviation ``rsd`` keeps the estimate
    well inside 5% of the exact count, and its state is a few kilobytes per
    day whatever the number of requests.
    """
    normed = with_norm(distinct_requests(requests)).where(F.col("norm").isNotNull() & (F.col("norm") != ""))
    # Copies share their id, so after de-duplication a plain count is exact; mixing an exact
    # distinct count with the sketch would make Spark keep one sketch per request id.
    return normed.groupBy(F.to_date("asked_at").alias("asked_day")).agg(
        F.count("*").alias("n_requests"),
        F.approx_count_distinct("norm", rsd).alias("distinct_questions"))
