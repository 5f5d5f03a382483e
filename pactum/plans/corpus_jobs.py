"""Jobs over the question-answer corpus (``corpus_articles``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactum.functions.taxonomy import UNKNOWN_TYPE
from pactum.functions.text import corpus_of
from pactum.operators import chunking, corpus
from pactum.session import run_dir
from pactum.sources.corpus_json import read_corpus_json
from pactum.sources.tables import read_table, table_path

MAX_EVAL_ARTICLES = 20
MAX_CONTEXT_CHARS = 8000
MIN_TYPE_COUNT = 5

EXTRACTION_SYSTEM_MESSAGE = (
    "You review commercial contracts. Quote, word for word, the passage of the "
    "contract below that forms the requested clause. Return only the quoted text. "
    "If the contract has no such clause, reply exactly NOT FOUND.")


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus article rows of ``data_dir``, read with their declared schema."""
    return read_table(spark, data_dir, "corpus_articles")


def load_corpus_files(spark: SparkSession, folder: str, out_dir: str | None = None, one_article_per_line: bool = False) -> DataFrame:
    """Load all raw corpus JSON files below ``folder`` into the table ``<out>/corpus_articles.parquet``.

    Every other job then runs on ``<out>`` as its data folder. A file that is
    not valid JSON fails the job before anything can be read from there.
    Files with one article per line are read by several tasks each.
    """
    out = out_dir or run_dir(spark, "load_corpus_files")
    read_corpus_json(spark, folder, one_article_per_line).write.mode("errorifexists").parquet(table_path(out, "corpus_articles"))
    return articles(spark, out).select("source_file", "article_pos", "title", "paragraphs")


def main_contracts(spark: SparkSession, data_dir: str, min_count: int = MIN_TYPE_COUNT) -> DataFrame:
    """The loader's contracts of the main (training) corpus, not persisted."""
    return corpus.load_contracts(articles(spark, data_dir), "main", min_count)


def heldout_contracts(spark: SparkSession, data_dir: str, min_count: int = MIN_TYPE_COUNT) -> DataFrame:
    """The loader's contracts of the held-out corpus alone (own minimum)."""
    return corpus.load_contracts(articles(spark, data_dir), "heldout", min_count)


def load_contracts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   min_count: int = MIN_TYPE_COUNT) -> DataFrame:
    """Load the main corpus into one labelled row per contract and store it.

    Articles with a null title are written to ``<out>/quarantine`` and
    left out; the contracts are written to ``<out>/contracts`` and the job
    returns that stored table, so later steps do not recompute the load.
    """
    out = out_dir or run_dir(spark, "load_contracts")
    arts = corpus.in_corpus(articles(spark, data_dir), "main")
    corpus.untitled_articles(arts).write.mode("errorifexists").parquet(f"{out}/quarantine")
    contracts = corpus.load_contracts(arts, None, min_count)
    contracts.write.mode("errorifexists").parquet(f"{out}/contracts")
    return spark.read.parquet(f"{out}/contracts")


def chunk_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping 500-word chunks (every 450 words) of the loaded main-corpus contracts, with ids."""
    return chunking.chunk_contracts(main_contracts(spark, data_dir))


def contracts_and_chunks_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts the loader keeps, and their searchable chunks, per type."""
    return chunking.contracts_and_chunks_per_type(main_contracts(spark, data_dir))


def flatten_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per question of every paragraph, with its place in the file and its answers as two lists."""
    q = corpus.questions(articles(spark, data_dir), keep_context=False)
    empty_s = F.array().cast("array<string>")
    empty_i = F.array().cast("array<int>")
    return q.select(
        "article_id", "source_file", "article_pos", "para_pos", "qa_pos", "qa_id", "title",
        "question", "is_impossible",
        F.coalesce(F.transform("answers", lambda a: a["text"]), empty_s).alias("answer_texts"),
        F.coalesce(F.transform("answers", lambda a: a["answer_start"]), empty_i).alias("answer_starts"))


def gold_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's reference answer: its first listed answer, or NOT FOUND when it lists none."""
    q = corpus.questions(articles(spark, data_dir), keep_context=False)
    return q.select("article_id", "para_pos", "qa_pos", "qa_id",
                    corpus.gold_answer("answers").alias("gold"))


def tagged_questions(arts: DataFrame, keep_context: bool = False) -> DataFrame:
    """Questions with the clause type their text names; others dropped."""
    q = corpus.questions(arts, keep_context=keep_context)
    return q.withColumn("clause", corpus.clause_of("question")).where(F.col("clause").isNotNull())


def tag_clause_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions tagged with the first clause type their text names; untagged questions are dropped."""
    return tagged_questions(articles(spark, data_dir)).select(
        "article_id", "para_pos", "qa_pos", "qa_id", "question", "clause")


def short_paragraphs(spark: SparkSession, data_dir: str, max_chars: int = MAX_CONTEXT_CHARS) -> DataFrame:
    """Paragraphs short enough (at most ``max_chars`` code points) to send whole to an extractor."""
    p = corpus.paragraph_contexts(articles(spark, data_dir)).where(F.col("context").isNotNull())
    return (p.select("article_id", "para_pos", F.length("context").cast("int").alias("n_chars"))
            .where(F.col("n_chars") <= max_chars))


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title's contexts, across articles and files, joined into one document in file order."""
    return corpus.assemble_documents(articles(spark, data_dir))


def label_contract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract type of every distinct title, by the ordered keyword rule."""
    titles = articles(spark, data_dir).where(F.col("title").isNotNull()).select(
        F.col("title").alias("filename")).distinct()
    return corpus.label_titles(titles)


def typed_titles_per_corpus(arts: DataFrame) -> DataFrame:
    """Distinct ``(corpus, filename)`` having a non-null context, typed."""
    p = corpus.paragraph_contexts(arts.where(F.col("title").isNotNull())).where(F.col("context").isNotNull())
    titles = p.select(corpus_of("source_file").alias("corpus"), F.col("title").alias("filename")).distinct()
    return corpus.label_titles(titles)


def type_counts_of(arts: DataFrame, min_count: int = MIN_TYPE_COUNT) -> DataFrame:
    """Contracts per type in each corpus, and whether the loader keeps the type there."""
    counts = typed_titles_per_corpus(arts).groupBy("corpus", "contract_type").agg(
        F.count("*").alias("n_contracts"))
    return counts.withColumn(
        "kept", (F.col("contract_type") != UNKNOWN_TYPE) & (F.col("n_contracts") >= min_count))


def type_counts(spark: SparkSession, data_dir: str, min_count: int = MIN_TYPE_COUNT) -> DataFrame:
    """Contracts per type in each corpus, and whether the loader keeps the type."""
    return type_counts_of(articles(spark, data_dir), min_count)


def corpus_summary(spark: SparkSession, data_dir: str, min_count: int = MIN_TYPE_COUNT) -> DataFrame:
    """Per corpus: articles, titles, paragraphs, questions, answered questions and loaded contracts and types."""
    arts = articles(spark, data_dir)
    paras = F.coalesce(F.col("paragraphs"), F.array())
    n_q = F.aggregate(paras, F.lit(0).cast("long"),
                      lambda acc, p: acc + F.coalesce(F.size(p["qas"]), F.lit(0)).cast("long"))
    answered = F.aggregate(
        paras, F.lit(0).cast("long"),
        lambda acc, p: acc + F.size(F.filter(F.coalesce(p["qas"], F.array()),
                                             lambda q: F.coalesce(F.size(q["answers"]), F.lit(0)) > 0)).cast("long"))
    per_article = arts.select(corpus_of("source_file").alias("corpus"), "title",
                              F.size(paras).cast("long").alias("n_p"), n_q.alias("n_q"), answered.alias("n_a"))
    stats = per_article.groupBy("corpus").agg(
        F.count("*").alias("n_articles"), F.count_distinct("title").alias("n_titles"),
        F.sum("n_p").alias("n_paragraphs"), F.sum("n_q").alias("n_questions"),
        F.sum("n_a").alias("n_answered"))
    kept = (type_counts_of(arts, min_count).where("kept").groupBy("corpus")
            .agg(F.sum("n_contracts").alias("n_contracts"), F.count("*").alias("n_types")))
    return (stats.join(kept, "corpus", "left")
            .select("corpus", "n_articles", "n_titles", "n_paragraphs", "n_questions", "n_answered",
                    F.coalesce("n_contracts", F.lit(0)).cast("long").alias("n_contracts"),
                    F.coalesce("n_types", F.lit(0)).cast("long").alias("n_types")))


def duplicate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that exactly repeat an earlier article (same title, same paragraphs).

    Copies are grouped by title and a SHA-256 of the paragraph list, so the
    paragraphs themselves are never shuffled, and the earliest copy is a
    partial ``min`` aggregate: a large group of copies adds no skew.
    """
    arts = articles(spark, data_dir).where(F.col("title").isNotNull())
    keyed = arts.select("article_id", "source_file", "article_pos", "title",
                        F.sha2(F.to_json(F.struct("paragraphs")), 256).alias("content_key"))
    first = keyed.groupBy("title", "content_key").agg(
        F.min(F.struct("source_file", "article_pos", "article_id")).alias("first"))
    joined = keyed.join(first, ["title", "content_key"])
    return (joined.where(F.col("article_id") != F.col("first.article_id"))
            .select("article_id", F.col("first.article_id").alias("first_article_id"), "title",
                    (corpus_of("source_file") != corpus_of(F.col("first.source_file"))).alias("cross_file")))


def _answers(arts: DataFrame) -> DataFrame:
    q = corpus.questions(arts)
    return q.select("article_id", "para_pos", "qa_pos", "qa_id", "context",
                    F.posexplode("answers").alias("answer_pos", "answer")).select(
        "article_id", "para_pos", "qa_pos", F.col("answer_pos").cast("int").alias("answer_pos"), "qa_id",
        "context", F.col("answer.answer_start").alias("answer_start"), F.col("answer.text").alias("answer_text"))


def offset_mismatch(context: str = "context", start: str = "answer_start", text: str = "answer_text"):
    """Whether a stored answer offset fails to point at its text (code points)."""
    c, s, t = F.col(context), F.col(start), F.col(text)
    return s.isNull() | (s < 0) | t.isNull() | (F.substring(c, s + 1, F.length(t)) != t)


def answer_offset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers whose stored offset does not point at their text, with the text's first real position."""
    a = _answers(articles(spark, data_dir)).where(
        F.col("context").isNotNull() & F.col("answer_text").isNotNull())
    return (a.where(offset_mismatch())
            .select("article_id", "para_pos", "qa_pos", "answer_pos", "qa_id", "answer_start", "answer_text",
                    (F.instr("context", F.col("answer_text")) - 1).cast("int").alias("found_at")))


def corpus_problems(arts: DataFrame) -> DataFrame:
    """One row per ``(article_id, qa_id, problem)`` of format breaks."""
    null_qa = F.lit(None).cast("string")
    p = F.col("paragraphs")
    article_level = arts.select(
        "article_id", null_qa.alias("qa_id"),
        F.filter(F.array(
            F.when(F.col("title").isNull(), F.lit("null_title")),
            F.when(p.isNull() | (F.size(p) == 0), F.lit("no_paragraphs")),
            F.when(F.exists(F.coalesce(p, F.array()), lambda x: x["context"].isNull()), F.lit("null_context"))),
            lambda x: x.isNotNull()).alias("problems"))
    q = corpus.questions(arts)
    answers = F.coalesce(F.col("answers"), F.array())
    mismatch = F.col("context").isNotNull() & F.exists(
        answers, lambda a: a["text"].isNull() | a["answer_start"].isNull() | (a["answer_start"] < 0)
        | (F.substring(F.col("context"), a["answer_start"] + 1, F.length(a["text"])) != a["text"]))
    question_level = q.select(
        "article_id", "qa_id",
        F.filter(F.array(
            F.when(F.col("question").isNull(), F.lit("null_question")),
            F.when(F.coalesce(F.col("is_impossible"), F.lit(False)) & (F.size(answers) > 0),
                   F.lit("impossible_with_answers")),
            F.when(mismatch, F.lit("answer_mismatch"))),
            lambda x: x.isNotNull()).alias("problems"))
    both = article_level.unionByName(question_level)
    return both.select("article_id", "qa_id", F.explode("problems").alias("problem")).dropDuplicates()


def validate_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every format break of the corpus, written to a quarantine table."""
    out = out_dir or run_dir(spark, "validate_corpus")
    corpus_problems(articles(spark, data_dir)).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def clause_coverage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions and answered questions per contract type and clause type, over both corpora."""
    arts = articles(spark, data_dir).where(F.col("title").isNotNull())
    q = tagged_questions(arts).withColumn("contract_type", corpus.contract_type_of("title"))
    answered = (F.coalesce(F.size("answers"), F.lit(0)) > 0).cast("long")
    return (q.groupBy("contract_type", "clause")
            .agg(F.count("*").alias("n_questions"), F.sum(answered).alias("n_answered"))
            .withColumn("answered_share", F.col("n_answered") / F.col("n_questions")))


def heldout_leakage(spark: SparkSession, data_dir: str, min_count: int = MIN_TYPE_COUNT) -> DataFrame:
    """Held-out contracts whose title or exact text also occurs in training.

    Training texts are reduced to one row per SHA-256 of the text (with the
    smallest filename) before the join, so a text shared by many training
    contracts never multiplies rows.
    """
    arts = articles(spark, data_dir)
    held = corpus.load_contracts(arts, "heldout", min_count).select(
        "filename", F.sha2("text", 256).alias("text_key"))
    train = corpus.load_contracts(arts, "main", min_count).select(
        "filename", F.sha2("text", 256).alias("text_key"))
    by_text = train.groupBy("text_key").agg(F.min("filename").alias("text_train"))
    by_title = train.select(F.col("filename"), F.lit(True).alias("same_title"))
    joined = held.join(by_text, "text_key", "left").join(by_title, "filename", "left")
    return (joined.where(F.col("text_train").isNotNull() | F.col("same_title").isNotNull())
            .select("filename", F.coalesce("text_train", "filename").alias("train_filename"),
                    F.coalesce("same_title", F.lit(False)).alias("same_title"),
                    F.col("text_train").isNotNull().alias("same_text")))


def evaluation_pairs(arts: DataFrame, max_articles: int | None = MAX_EVAL_ARTICLES,
                     max_chars: int = MAX_CONTEXT_CHARS) -> DataFrame:
    """Tagged questions of the first ``max_articles`` main articles with short contexts.

    The cap counts articles before any filter. Only the article keys go
    through the top-k; the chosen ids (a bounded set) are broadcast back.
    """
    main = corpus.in_corpus(arts, "main")
    if max_articles is not None:
        first = main.select("article_id", "source_file", "article_pos") \
            .orderBy("source_file", "article_pos").limit(max_articles).select("article_id")
        main = main.join(F.broadcast(first), "article_id", "left_semi")
    q = tagged_questions(main, keep_context=True).where(
        F.col("context").isNotNull() & (F.length("context") <= max_chars))
    return q.select("article_id", "para_pos", "qa_pos", "qa_id", "question", "context", "clause",
                    corpus.gold_answer("answers").alias("gold"))


def select_evaluation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clause evaluation pairs: tagged questions of the first 20 main articles with short contexts."""
    return evaluation_pairs(articles(spark, data_dir))


def extraction_prompt_messages(pairs: DataFrame, system_message: str = EXTRACTION_SYSTEM_MESSAGE) -> DataFrame:
    """System and user messages asking a chat model to quote a clause."""
    user = F.concat(F.col("clause"), F.lit(" clause, to be quoted from this text:\n\n"), F.col("context"))
    return pairs.withColumn("system_message", F.lit(system_message)).withColumn("user_message", user)


def extraction_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages asking a model to quote each evaluation pair's clause from its context."""
    return extraction_prompt_messages(select_evaluation_pairs(spark, data_dir)).select(
        "article_id", "para_pos", "qa_pos", "clause", "system_message", "user_message")
