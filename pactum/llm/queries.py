"""The corpus jobs over stored tables: each reads its whole table and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactum.llm.conversations import maximal_conversations
from pactum.llm.decontamination import benchmark_leaks
from pactum.llm.near_duplicates import duplicate_classes
from pactum.llm.mixing import copies
from pactum.llm.nearest import nearest
from pactum.llm.packing import pack_documents
from pactum.llm.personal_data import find_personal_data
from pactum.llm.quality import MIN_SCORE, held_out, score_documents, train_quality_model
from pactum.llm.ranking import rank_documents
from pactum.llm.secret_scan import scan_secrets
from pactum.llm.token_codes import token_corpus
from pactum.llm.warc import archive_pages
from pactum.sources.tables import read_table


def tokenizer_path() -> str:
    """The vocabulary that these jobs count and write tokens with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials left in the texts of ``documents``, to be removed before training."""
    return scan_secrets(read_table(spark, sf_dir, "documents"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` as token files with direct access to every token, ready for a training loader."""
    return token_corpus(read_table(spark, sf_dir, "documents"), tokenizer_path())


def web_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``pages`` as seekable web archives that store equal pages once, checked by reading them back."""
    return archive_pages(read_table(spark, sf_dir, "pages"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal identifiers in the texts of ``documents``, to be masked before training."""
    return find_personal_data(read_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document, of which training should see one member."""
    return duplicate_classes(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``benchmark`` items that ``documents`` contain, which would spoil an evaluation."""
    return benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the ``labels`` that aren't held out for measuring it."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` packed into training sequences that mix sources and hold no two near copies."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path(), with_text=False, near_copies=True)


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The logged ``conversations`` as training texts, each without its earlier snapshots."""
    return maximal_conversations(read_table(spark, sf_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest rows of ``embeddings`` for every row whose id is divisible by twenty."""
    return nearest(read_table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty ``documents`` that share most with each ``benchmark`` item, word for word, to judge leaks and coverage."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every row of ``documents`` a training mix takes, so that sources meet their target weights."""
    return copies(read_table(spark, sf_dir, "documents"))
