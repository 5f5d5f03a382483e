"""Jobs over the model-output logs, the training log and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactum.operators import metrics, predictions, requests, training_log
from pactum.plans.corpus_jobs import MIN_TYPE_COUNT, articles, heldout_contracts, tagged_questions
from pactum.functions.text import normalise_ws, strip_ws
from pactum.operators.corpus import contract_type_of, gold_answer, paragraph_contexts, questions
from pactum.sources.tables import read_table

SPAN_READER = "span-reader-base"
CHAT_EXTRACTOR = "chat-extractor-small"
RUN_MODEL = ["run_id", "model"]


# Clause extraction log ------------------------------------------------------

def latest_clause_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chosen attempt per run, model and question of the clause extraction log."""
    return predictions.latest_clause_answers(read_table(spark, data_dir, "clause_predictions"))


def gold_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clause tag and gold answer per qa_id, from its first occurrence in the corpus."""
    tagged = tagged_questions(articles(spark, data_dir)).withColumn("gold", gold_answer("answers"))
    return predictions.first_occurrence_by_qa(tagged, ["clause", "gold"])


def judge_clause_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's latest answer judged against the corpus gold answer by the substring rule."""
    return predictions.judge_answers(latest_clause_predictions(spark, data_dir), gold_by_question(spark, data_dir))


def extraction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged pairs, correct pairs and accuracy per extraction run and model."""
    return predictions.accuracy_table(judge_clause_predictions(spark, data_dir), RUN_MODEL)


def extraction_accuracy_by_clause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged pairs, correct pairs and accuracy per run, model and clause type."""
    return predictions.accuracy_table(judge_clause_predictions(spark, data_dir), [*RUN_MODEL, "clause"])


def compare_clause_extractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two extraction models' accuracy side by side per run, per clause and overall."""
    return predictions.side_by_side(
        judge_clause_predictions(spark, data_dir),
        {"span_reader_accuracy": SPAN_READER, "chat_extractor_accuracy": CHAT_EXTRACTOR})


def missed_pairs_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions some model answered wrongly in a run, with the models that missed them."""
    return predictions.missed_pairs(judge_clause_predictions(spark, data_dir))


def contract_clause_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each contract says on each clause type, as quoted by each extraction model."""
    asked = predictions.first_occurrence_by_qa(tagged_questions(articles(spark, data_dir)), ["clause", "title"])
    answers = latest_clause_predictions(spark, data_dir).where("status = 'ok'").join(asked, "qa_id").where("title IS NOT NULL")
    quote = F.when(predictions.is_quote(F.col("predicted")), strip_ws("predicted"))
    return answers.groupBy("run_id", "model", F.col("title").alias("filename"), "clause").agg(
        F.count("*").alias("n_questions"), F.array_sort(F.collect_set(quote)).alias("quotes")) \
        .select("run_id", "model", "filename", "clause", contract_type_of("filename").alias("contract_type"), "n_questions", "quotes")


def unsupported_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes that don't occur in the text they were asked about, and whether only their form differs."""
    arts = articles(spark, data_dir)
    place = ["source_file", "article_pos", "para_pos"]
    asked = predictions.first_occurrence_by_qa(questions(arts, keep_context=False), place)
    contexts = paragraph_contexts(arts).where("context IS NOT NULL").select(*place, "title", "context")
    quotes = latest_clause_predictions(spark, data_dir).where((F.col("status") == "ok") & predictions.is_quote(F.col("predicted")))
    found = quotes.join(asked, "qa_id").join(contexts, place).where(~F.col("context").contains(strip_ws("predicted")))
    form = normalise_ws("context").contains(normalise_ws("predicted"))
    return found.select("run_id", "model", "qa_id", F.col("title").alias("filename"), "predicted",
                        F.when(form, "form").otherwise("wording").alias("differs"))


def qa_window_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """An extractive reader's best answer per question over every window of its context."""
    return predictions.best_windows(read_table(spark, data_dir, "reader_windows"))


def extractor_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures, retries, null replies and unresolved questions per extraction run and model."""
    return predictions.run_health(read_table(spark, data_dir, "clause_predictions"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency count and approximate median and 95th percentile per extraction model."""
    return predictions.latency_quantiles(read_table(spark, data_dir, "clause_predictions"))


# Contract-type prediction log -------------------------------------------------

def latest_type_predictions(spark: SparkSession, data_dir: str, min_count: int = MIN_TYPE_COUNT) -> DataFrame:
    """Each classifier's latest prediction per held-out contract, with the contract's true type."""
    return predictions.latest_type_answers(read_table(spark, data_dir, "type_predictions"),
                                           heldout_contracts(spark, data_dir, min_count))


def type_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier run's accuracy on the held-out contracts it scored."""
    return metrics.accuracy(latest_type_predictions(spark, data_dir), RUN_MODEL)


def type_macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier run's macro F1 over every label seen as truth or prediction."""
    return metrics.macro_f1(latest_type_predictions(spark, data_dir), RUN_MODEL)


def type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label precision, recall, F1 and support per classifier run, with macro and weighted averages."""
    return metrics.classification_report(latest_type_predictions(spark, data_dir), RUN_MODEL)


def type_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out contracts per true and predicted type for each classifier run."""
    return metrics.confusion(latest_type_predictions(spark, data_dir), RUN_MODEL)


def compare_type_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 of a run's classifiers on the contracts all of them scored."""
    rows = predictions.common_rows(latest_type_predictions(spark, data_dir))
    acc = metrics.accuracy(rows, RUN_MODEL)
    f1 = metrics.macro_f1(rows, RUN_MODEL).select(*RUN_MODEL, "macro_f1")
    return acc.join(f1, RUN_MODEL).select(*RUN_MODEL, "n", "accuracy", "macro_f1")


# Fine-tuning log ----------------------------------------------------------------

def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fine-tuning run's best epoch, using the values re-logged after a resume."""
    return training_log.best_epochs(read_table(spark, data_dir, "training_log"))


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's final metric values per epoch, one column per metric."""
    return training_log.curves(read_table(spark, data_dir, "training_log"))


def resumed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tuning runs that were stopped and resumed, the epochs logged twice and when they resumed."""
    return training_log.resumed(read_table(spark, data_dir, "training_log"))


# Search request log -------------------------------------------------------------

def hot_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most asked normalised search questions with request and session counts."""
    return requests.hot_questions(read_table(spark, data_dir, "rag_requests"))


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search requests that reached the service more than an hour after they were asked."""
    return requests.late_requests(read_table(spark, data_dir, "rag_requests"))


def approx_distinct_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact requests and estimated distinct questions per day of the search log."""
    return requests.daily_distinct_questions(read_table(spark, data_dir, "rag_requests"))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"F", "DataFrame", "SparkSession"}]
