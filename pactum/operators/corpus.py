"""Flattening, assembling and typing the nested question-answer corpus.

Article rows carry ``(article_id, source_file, article_pos, title,
paragraphs)``. File order carries meaning (it decides the order in which a
title's paragraphs are joined), so positions are kept as columns from the
start and every ordered result sorts by them explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactum.functions.taxonomy import CLAUSE_TYPES, CONTRACT_TYPES, NOT_FOUND, UNKNOWN_TYPE
from pactum.functions.text import first_keyword

ARTICLE_COLS = ["article_id", "source_file", "article_pos", "title"]


def in_corpus(articles: DataFrame, corpus: str) -> DataFrame:
    """Articles of one corpus ('main' or 'heldout'): files under ``corpus/``."""
    return articles.where(F.col("source_file").startswith(f"{corpus}/"))


def paragraphs(articles: DataFrame) -> DataFrame:
    """One row per paragraph with its 0-based position; empty lists give none."""
    return (articles
            .select(*ARTICLE_COLS, F.posexplode("paragraphs").alias("para_pos", "para"))
            .select(*ARTICLE_COLS, F.col("para_pos").cast("int").alias("para_pos"),
                    F.col("para.context").alias("context"), F.col("para.qas").alias("qas")))


def paragraph_contexts(articles: DataFrame) -> DataFrame:
    """One row per paragraph with its position and context only.

    Exploding ``paragraphs.context`` (an array of one field) lets the
    Parquet scan read just the contexts, not the questions and answers.
    """
    return (articles
            .select(*ARTICLE_COLS, F.posexplode(F.col("paragraphs.context")).alias("para_pos", "context"))
            .select(*ARTICLE_COLS, F.col("para_pos").cast("int").alias("para_pos"), "context"))


def questions(articles: DataFrame, keep_context: bool = True) -> DataFrame:
    """One row per question with its place in the file, context and answers."""
    paras = paragraphs(articles)
    ctx = ["context"] if keep_context else []
    return (paras
            .select(*ARTICLE_COLS, "para_pos", *ctx, F.posexplode("qas").alias("qa_pos", "qa"))
            .select(*ARTICLE_COLS, "para_pos", F.col("qa_pos").cast("int").alias("qa_pos"), *ctx,
                    F.col("qa.qa_id").alias("qa_id"), F.col("qa.question").alias("question"),
                    F.col("qa.is_impossible").alias("is_impossible"),
                    F.col("qa.answers").alias("answers")))


def contract_type_of(title: Column | str, types: Sequence[str] = CONTRACT_TYPES,
                     default: str = UNKNOWN_TYPE, word_boundary: bool = False) -> Column:
    """The first type, in list order, named anywhere in the title, ignoring case."""
    return first_keyword(title, types, default, word_boundary)


def clause_of(question: Column | str, clauses: Sequence[str] = CLAUSE_TYPES) -> Column:
    """The first clause type named in a question, or null."""
    return first_keyword(question, clauses, None)


def gold_answer(answers: Column | str) -> Column:
    """The first answer's text, or the NOT FOUND sentinel for no answers."""
    a = F.col(answers) if isinstance(answers, str) else answers
    return F.when(F.coalesce(F.size(a), F.lit(-1)) > 0, F.get(a, 0).getField("text")) \
        .otherwise(F.lit(NOT_FOUND))


def assemble_documents(articles: DataFrame) -> DataFrame:
    """One document per distinct title: its contexts joined by '\\n' in file order.

    Articles sharing a title merge, across files. Titled paragraphs with a
    non-null context contribute; ``n_articles`` counts contributing
    articles and ``n_paragraphs`` the joined contexts.
    """
    paras = (paragraph_contexts(articles.where(F.col("title").isNotNull()))
             .where(F.col("context").isNotNull()))
    parts = F.sort_array(F.collect_list(
        F.struct("source_file", "article_pos", "para_pos", "article_id", "context")))
    grouped = paras.groupBy(F.col("title").alias("filename")).agg(parts.alias("parts"))
    return grouped.select(
        "filename",
        F.array_join(F.transform("parts", lambda p: p["context"]), "\n").alias("text"),
        F.size(F.array_distinct(F.transform("parts", lambda p: p["article_id"])))
        .cast("long").alias("n_articles"),
        F.size("parts").cast("long").alias("n_paragraphs"))


def label_titles(docs: DataFrame, title_col: str = "filename") -> DataFrame:
    """Add ``contract_type`` from the title by the ordered keyword rule."""
    return docs.withColumn("contract_type", contract_type_of(title_col))


def keep_frequent_types(typed: DataFrame, min_count: int = 5, label: str = "contract_type") -> DataFrame:
    """Keep known types with at least ``min_count`` rows in ``typed``.

    The type counts have one row per label of the taxonomy at most, a
    proven bound, so they are broadcast into the semi-join.
    """
    kept = (typed.groupBy(label).count()
            .where((F.col("count") >= min_count) & (F.col(label) != UNKNOWN_TYPE))
            .select(label))
    return typed.join(F.broadcast(kept), label, "left_semi")


def untitled_articles(articles: DataFrame) -> DataFrame:
    """Articles the loader quarantines: those with a null title."""
    return articles.where(F.col("title").isNull())


def load_contracts(articles: DataFrame, corpus: str | None = "main", min_count: int = 5) -> DataFrame:
    """One labelled row ``(filename, text, contract_type)`` per contract.

    Articles of ``corpus`` are assembled per title, typed from the title,
    and types that are unknown or have fewer than ``min_count`` contracts
    in this corpus are dropped. ``corpus=None`` loads every file.
    """
    arts = articles if corpus is None else in_corpus(articles, corpus)
    docs = label_titles(assemble_documents(arts)).select("filename", "text", "contract_type")
    return keep_frequent_types(docs, min_count).select("filename", "text", "contract_type")
