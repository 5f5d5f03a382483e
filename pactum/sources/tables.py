"""Declared schemas of the stored tables and a reader for them.

Reading with a declared schema (rather than trusting the file footer) makes
a job fail fast on a changed layout and lets Spark prune nested columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ANSWER = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("answer_start", T.IntegerType()),
])
QA = T.StructType([
    T.StructField("qa_id", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("is_impossible", T.BooleanType()),
    T.StructField("answers", T.ArrayType(ANSWER)),
])
PARAGRAPH = T.StructType([
    T.StructField("context", T.StringType()),
    T.StructField("qas", T.ArrayType(QA)),
])

SCHEMAS: dict[str, T.StructType] = {
    "corpus_articles": T.StructType([
        T.StructField("article_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("article_pos", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("paragraphs", T.ArrayType(PARAGRAPH)),
    ]),
    "clause_predictions": T.StructType([
        T.StructField("prediction_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("qa_id", T.StringType()),
        T.StructField("predicted", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "type_predictions": T.StructType([
        T.StructField("prediction_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("predicted_type", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]),
    "rag_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("question", T.StringType()),
        T.StructField("n_results", T.IntegerType()),
        T.StructField("query_embedding", T.ArrayType(T.FloatType())),
    ]),
    "index_entries": T.StructType([
        T.StructField("chunk_id", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("indexed_at", T.TimestampType()),
    ]),
    "training_log": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("step", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
