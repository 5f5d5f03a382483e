"""Model-backed jobs: encoder classification and clause extraction.

The default backends are offline stand-ins (see
:mod:`pactum.operators.backends`); production runs pass real encoders,
readers and chat clients with the same interfaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactum.functions.taxonomy import CONTRACT_TYPES
from pactum.operators import generation, neural, predictions, qa, splits
from pactum.operators.backends import ExtractiveChat, HashingTokenizer, KeywordEncoder, OverlapReader
from pactum.plans.corpus_jobs import articles, evaluation_pairs, extraction_prompt_messages, heldout_contracts, \
    main_contracts, select_evaluation_pairs


def tokenize_heads(spark: SparkSession, data_dir: str, tokenizer=None, max_length: int = 512) -> DataFrame:
    """The first tokens of every loaded training contract as padded ids and mask."""
    return neural.tokenize_heads(main_contracts(spark, data_dir), tokenizer or HashingTokenizer(), max_length)


def _keyword_encoder(labels: list[str], tokenizer: HashingTokenizer) -> KeywordEncoder:
    ids = tokenizer.encode([name.replace(" Agreement", "") for name in labels])
    return KeywordEncoder(ids)


def classify_with_model(spark: SparkSession, data_dir: str, tokenizer=None, encoder=None,
                        batch_size: int = 16) -> DataFrame:
    """Score held-out contracts on their first 512 tokens and decode the argmax label."""
    tokenizer = tokenizer or HashingTokenizer()
    labels = splits.label_dictionary(main_contracts(spark, data_dir))
    if encoder is None:
        names = [r.contract_type for r in labels.orderBy("label_id").collect()]
        encoder = _keyword_encoder(names or CONTRACT_TYPES, tokenizer)
    held = heldout_contracts(spark, data_dir)
    heads = neural.tokenize_heads(held, tokenizer, 512, keep=("filename", "contract_type"))
    return neural.classify(heads, encoder, labels, batch_size).select("filename", "contract_type", "predicted_type")


def _reader_answers(pairs: DataFrame, tokenizer=None, reader=None) -> DataFrame:
    scored = neural.reader_scores(pairs, tokenizer or HashingTokenizer(), reader or OverlapReader())
    return qa.decode_spans(scored).join(pairs.select("article_id", "para_pos", "qa_pos", "qa_id", "clause", "gold"),
                                        ["article_id", "para_pos", "qa_pos"])


def decode_spans(spark: SparkSession, data_dir: str, tokenizer=None, reader=None) -> DataFrame:
    """Answer text or NOT FOUND from a reader's scores on the first window of each clause question of all main articles."""
    return _reader_answers(evaluation_pairs(articles(spark, data_dir), max_articles=None), tokenizer, reader).select(
        "article_id", "para_pos", "qa_pos", "answer")


def extract_spans_with_qa_model(spark: SparkSession, data_dir: str, tokenizer=None, reader=None) -> DataFrame:
    """Answer each evaluation pair with an extractive reader and judge it."""
    a = _reader_answers(select_evaluation_pairs(spark, data_dir), tokenizer, reader)
    return a.select("article_id", "para_pos", "qa_pos", "qa_id", "clause", "gold",
                    F.col("answer").alias("predicted"),
                    predictions.is_correct(F.col("gold"), F.col("answer")).alias("correct"))


def extract_clauses_with_chat_model(spark: SparkSession, data_dir: str, backend=None,
                                    max_concurrency: int = 8) -> DataFrame:
    """Ask a chat model (temperature 0, 500 tokens) to quote each pair's clause, and judge it.

    A null reply becomes the empty string, as the judge expects; a failed
    call leaves ``predicted`` null, fills ``error`` and is not judged.
    """
    pairs = extraction_prompt_messages(select_evaluation_pairs(spark, data_dir))
    prompts = pairs.select("article_id", "para_pos", "qa_pos", "qa_id", "clause", "gold",
                           generation.chat_messages(F.col("system_message"), F.col("user_message")).alias("messages"))
    out = generation.complete(prompts, "messages", backend or ExtractiveChat(), 0.0, 500, max_concurrency)
    predicted = F.when(F.col("error").isNull(), F.coalesce(F.col("reply"), F.lit("")))
    return out.select("article_id", "para_pos", "qa_pos", "qa_id", "clause", "gold", predicted.alias("predicted"),
                      "error", predictions.is_correct(F.col("gold"), predicted).alias("correct"))
