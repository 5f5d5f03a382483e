"""Streaming indexing of corpus articles as their files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pactum.functions.taxonomy import UNKNOWN_TYPE
from pactum.operators import chunking, corpus
from pactum.sources import collection
from pactum.sources.tables import SCHEMAS


def read_article_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["corpus_articles"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_index_new_articles(stream: DataFrame, stored: DataFrame, out_dir: str, checkpoint: str,
                             embedder: Callable, corpus_prefix: str = "main",
                             available_now: bool = True) -> StreamingQuery:
    """Chunk, embed and append the contracts of newly arrived articles.

    Each batch stores its articles, re-assembles the titles it touched from
    every article stored so far (a title may span batches), types them and
    stores their new and longer chunks under the batch's id; readers take each
    chunk's latest version, so text that arrives later is never lost. Ids of
    the ``stored`` collection are never rewritten, and a replayed batch
    writes its own chunks again.
    Articles of unknown type are not indexed; the minimum count per type
    of the batch loader does not apply to a stream.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arts = corpus.in_corpus(batch, corpus_prefix).where(F.col("title").isNotNull())
        arts.write.mode("overwrite").parquet(f"{out_dir}/articles/batch_id={batch_id}")
        touched = spark.read.parquet(f"{out_dir}/articles/batch_id={batch_id}").select("title").distinct()
        every = spark.read.schema(SCHEMAS["corpus_articles"]).parquet(f"{out_dir}/articles")
        docs = corpus.label_titles(corpus.assemble_documents(every.join(touched, "title", "left_semi")))
        docs = docs.where(F.col("contract_type") != UNKNOWN_TYPE)
        chunks = chunking.chunk_contracts(docs).join(stored.select("chunk_id"), "chunk_id", "left_anti")
        if batch_id:
            earlier = latest_chunks(spark, out_dir).where(F.col("batch_id") < batch_id)
            chunks = chunks.join(earlier, ["chunk_id", "text"], "left_anti")
        collection.embedded(chunks.select("chunk_id", "filename", "contract_type", "text"), embedder, collection.dimension(stored)) \
            .write.mode("overwrite").parquet(f"{out_dir}/chunks/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_chunks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of every chunk that the stream has indexed, with its ``batch_id``."""
    rows = spark.read.parquet(f"{out_dir}/chunks")
    newest = F.max(F.struct("batch_id", *[c for c in collection.COLUMNS if c != "chunk_id"])).alias("row")
    return rows.groupBy("chunk_id").agg(newest).select("chunk_id", "row.*")


def read_collection(spark: SparkSession, stored: DataFrame, out_dir: str) -> DataFrame:
    """The stored collection with the stream's chunks, which ``is_new`` marks."""
    return stored.select(*collection.COLUMNS, F.lit(False).alias("is_new")) \
        .unionByName(latest_chunks(spark, out_dir).select(*collection.COLUMNS, F.lit(True).alias("is_new")))
