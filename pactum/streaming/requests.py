"""Streaming jobs over the search request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pactum.operators import search
from pactum.sources.tables import SCHEMAS


def read_request_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """The request log as a stream of Parquet files, read in arrival order."""
    reader = spark.readStream.schema(SCHEMAS["rag_requests"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _recount_days(spark: SparkSession, out_dir: str, days: list) -> None:
    arrivals = spark.read.parquet(f"{out_dir}/arrivals").where(F.col("asked_day").isin(days))
    counts = arrivals.groupBy("asked_day", "asked_hour").agg(
        F.count_distinct("request_id").alias("n_requests"), F.count_distinct("session_id").alias("n_sessions"))
    counts.repartition("asked_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("asked_day").parquet(f"{out_dir}/counts")


def start_request_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep exact hourly request and session counts, however late a request arrives.

    Each batch stores its requests (one row per id) under
    ``arrivals/batch_id=<id>/asked_day=<day>``, then recounts only the
    days it touched from all stored arrivals (partition pruning keeps the
    rest unread), so a late row updates its hour and a repeated delivery
    is counted once. Counting distinct ids
    from stored rows keeps no unbounded state in the stream itself.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("request_id", F.date_trunc("hour", "asked_at").alias("asked_hour"),
                            F.to_date("asked_at").alias("asked_day"), "session_id").dropDuplicates(["request_id"])
        # Few files per day, and several tasks for a day that holds much of the batch.
        rows.hint("rebalance", "asked_day").write.mode("overwrite").partitionBy("asked_day") \
            .parquet(f"{out_dir}/arrivals/batch_id={batch_id}")
        days = [r.asked_day for r in spark.read.parquet(f"{out_dir}/arrivals/batch_id={batch_id}")
                .select("asked_day").distinct().collect()]
        if days:
            _recount_days(spark, out_dir, days)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_request_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/counts").select("asked_hour", "n_requests", "n_sessions")


def start_answer_requests(stream: DataFrame, index: DataFrame, cells: search.Cells, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Search each request id once as it arrives, appending its hits.

    ``dropDuplicates`` on the stream remembers every id already seen in
    the checkpointed state store, so later deliveries of an id, however
    late, are ignored, and a restart resumes from the last committed batch.
    """
    firsts = stream.dropDuplicates(["request_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Several steps read the batch; without the cache each would look up the ids already seen again.
        batch = batch.persist()
        hits = search.search(batch, index, cells, exact=True, persist=False)
        hits.select("request_id", "rank", "chunk_id", "filename", "contract_type", "distance") \
            .write.mode("overwrite").parquet(f"{out_dir}/hits/batch_id={batch_id}")
        batch.unpersist()

    writer = firsts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_answer_hits(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/hits").select(
        "request_id", "rank", "chunk_id", "filename", "contract_type", "distance")
