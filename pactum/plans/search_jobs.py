"""Jobs over the search request log and the stored search collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactum.operators import chunking, generation, search
from pactum.operators.backends import ExtractiveChat, HashingEmbedder
from pactum.plans.corpus_jobs import articles, evaluation_pairs, extraction_prompt_messages, main_contracts
from pactum.session import lasting_dir, run_dir
from pactum.sources import collection, latest
from pactum.sources.tables import read_table

MAX_EXCERPT_CHARS = 1000
HIT_COLUMNS = ["request_id", "rank", "chunk_id", "filename", "contract_type", "distance"]


def index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored search collection of ``data_dir``."""
    return read_table(spark, data_dir, "index_entries")


def collection_cells(spark: SparkSession, index: DataFrame, out_dir: str | None = None, settled: bool = False) -> search.Cells:
    """The collection's cells: built and stored when first asked for, loaded for as long as its rows are the same.

    Only ``settled`` cells are at a fixed point, which searches don't need.

    A finished build is announced by a row with its folder, so a stopped one is never read.
    """
    content = index.agg(F.count("*"), F.sum(F.xxhash64("chunk_id", "embedding").cast("decimal(38,0)"))).first()
    announced = lasting_dir(spark, "settled-cells" if settled else "cells", f"{tuple(content)}")
    path = latest.announced(spark, announced) if out_dir is None else None
    if path is not None:
        return search.Cells.load(spark, path)
    out = out_dir or run_dir(spark, "cells")
    search.build_cells(spark, index, settled=settled).save(spark, out)
    if out_dir is None:
        latest.announce(spark, announced, out)
    return search.Cells.load(spark, out)


def build_ann_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each stored chunk's cell; centroids, radii and sizes are stored beside it."""
    return collection_cells(spark, index_entries(spark, data_dir), out_dir, settled=True).assignment.select("chunk_id", "cell")


def _search(spark: SparkSession, data_dir: str, exact: bool, n_probe: int | None = None) -> DataFrame:
    index = index_entries(spark, data_dir)
    cells = collection_cells(spark, index)
    requests = read_table(spark, data_dir, "rag_requests")
    return search.search(requests, index, cells, exact=exact, n_probe=n_probe).select(*HIT_COLUMNS)


def _shared_search(spark: SparkSession, data_dir: str, **how) -> tuple[DataFrame, DataFrame]:
    """The exact search before its hits are copied to every request: each request's query, and each query's hits."""
    index = index_entries(spark, data_dir)
    return search.shared_search(read_table(spark, data_dir, "rag_requests"), index, collection_cells(spark, index), **how)


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact k nearest stored chunks per request (cell pruning with a lower-bound check)."""
    return _search(spark, data_dir, exact=True)


def ann_search(spark: SparkSession, data_dir: str, n_probe: int | None = None) -> DataFrame:
    """Approximate k nearest chunks: only the nearest cells of each request are probed."""
    return _search(spark, data_dir, exact=False, n_probe=n_probe)


def hits_per_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, requests reached and first-ranked hits per contract type of the exact search."""
    asked, hits = _shared_search(spark, data_dir)
    # Requests that share a query share its hits, so each query is counted once, times its requests.
    requests = asked.groupBy("qid").agg(F.count("request_id").alias("n"))
    types = hits.groupBy("qid", "contract_type").agg(F.count("*").alias("hits"), F.count_if(F.col("rank") == 1).alias("top1"))
    return types.join(requests, "qid").groupBy("contract_type").agg(
        F.sum(F.col("hits") * F.col("n")).alias("n_hits"), F.sum("n").alias("n_requests"),
        F.sum(F.col("top1") * F.col("n")).alias("n_top1"))


def _contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    asked, hits = _shared_search(spark, data_dir, keep=("question",))
    return generation.cited_contexts(asked.where(F.col("question").isNotNull()), hits, index_entries(spark, data_dir), MAX_EXCERPT_CHARS)


def rag_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's cited excerpt block: its hits' contracts and text in rank order."""
    return _contexts(spark, data_dir).select("request_id", "context", "n_sources")


def rag_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat messages asking a model to answer each request only from its cited excerpts."""
    return _contexts(spark, data_dir).select(
        "request_id", F.lit(generation.RAG_SYSTEM_MESSAGE).alias("system_message"),
        generation.rag_user_message(F.col("question"), F.col("context")).alias("user_message"))


def answer_requests_with_sources(spark: SparkSession, data_dir: str, backend=None, out_dir: str | None = None,
                                 max_concurrency: int | None = None) -> DataFrame:
    """Answer each request from its excerpts with a chat model, with its cited sources.

    Replies are stored below ``out_dir`` before anything is joined or
    aggregated, so the model is called once per request. A run that was
    stopped can be started again with the same ``out_dir`` and sends only
    what is still unanswered.
    """
    out = out_dir or run_dir(spark, "answer_requests")
    path = run_dir(spark, "request_contexts")
    # Requests that share a query repeat its excerpts, which this codec stores once where they are near.
    _contexts(spark, data_dir).write.option("compression", "zstd").parquet(path)
    asked = spark.read.parquet(path)
    prompts = asked.select("request_id", generation.rag_messages(F.col("question"), F.col("context")).alias("messages"))
    replies = generation.complete_once(prompts, "request_id", backend or ExtractiveChat(), out, max_concurrency=max_concurrency)
    return asked.select("request_id", "sources").join(replies, "request_id").select(
        "request_id", F.col("reply").alias("answer"), "sources", "error")


def index_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored chunks that are gone or changed, and current chunks the collection lacks."""
    stored = index_entries(spark, data_dir).select(
        "chunk_id", F.col("filename").alias("s_file"), F.col("contract_type").alias("s_type"),
        F.col("text").alias("s_text"))
    current = chunking.chunk_contracts(main_contracts(spark, data_dir)).select(
        "chunk_id", F.col("filename").alias("c_file"), F.col("contract_type").alias("c_type"),
        F.col("text").alias("c_text"))
    j = stored.join(current, "chunk_id", "full_outer")
    status = (F.when(F.col("c_file").isNull(), F.lit("gone"))
              .when(F.col("s_file").isNull(), F.lit("missing"))
              .when((F.col("s_text") != F.col("c_text")) | (F.col("s_file") != F.col("c_file"))
                    | (F.col("s_type") != F.col("c_type")), F.lit("changed")))
    return j.select("chunk_id", F.coalesce("s_file", "c_file").alias("filename"), status.alias("status")) \
        .where(F.col("status").isNotNull())


def build_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None, embedder=None) -> DataFrame:
    """Append every current chunk the stored collection lacks, embedded, and return the collection.

    New chunks are kept in one lasting folder per collection, so a second run adds nothing.
    """
    out = out_dir or lasting_dir(spark, "search_index", data_dir)
    stored = index_entries(spark, data_dir)
    chunks = chunking.chunk_contracts(main_contracts(spark, data_dir))
    dim = stored.select(F.size("embedding").alias("d")).limit(1).collect()
    embedder = embedder or HashingEmbedder(dim[0].d if dim else 32)
    collection.append_missing(spark, chunks, stored, out, embedder)
    return collection.collection_rows(spark, stored, out)


def embed_texts(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """Embed every current chunk's text with one embedder, in batches."""
    chunks = chunking.chunk_contracts(main_contracts(spark, data_dir)).select("chunk_id", "text")
    return generation.embed(chunks, "text", embedder or HashingEmbedder(32)).select("chunk_id", "embedding")


def search_by_text(spark: SparkSession, data_dir: str, embedder=None, k: int = search.DEFAULT_K) -> DataFrame:
    """Top chunks, with text and metadata, for each distinct question text of the request log."""
    index = index_entries(spark, data_dir)
    dim = index.select(F.size("embedding").alias("d")).limit(1).collect()
    embedder = embedder or HashingEmbedder(dim[0].d if dim else 32)
    questions = read_table(spark, data_dir, "rag_requests").where(F.col("question").isNotNull()) \
        .groupBy("question").agg(F.min("request_id").alias("request_id"))
    vectors = generation.embed(questions, "question", embedder, "query_embedding") \
        .withColumn("n_results", F.lit(k))
    hits = search.search(vectors, index, collection_cells(spark, index), exact=True)
    text = index.select("chunk_id", "text")
    return questions.join(hits, "request_id").join(text, "chunk_id").select(
        "question", "rank", "chunk_id", "filename", "contract_type", "distance", "text")


def chat_completions(spark: SparkSession, data_dir: str, backend=None, max_concurrency: int = 8) -> DataFrame:
    """One chat call per clause-extraction prompt of all main articles, with at most ``max_concurrency`` in flight."""
    pairs = evaluation_pairs(articles(spark, data_dir), max_articles=None)
    prompts = extraction_prompt_messages(pairs).select(
        "article_id", "para_pos", "qa_pos",
        generation.chat_messages(F.col("system_message"), F.col("user_message")).alias("messages"))
    return generation.complete(prompts, "messages", backend or ExtractiveChat(), 0.0, 500, max_concurrency) \
        .select("article_id", "para_pos", "qa_pos", "reply", "error")


def ann_recall(spark: SparkSession, data_dir: str, n_probe: int | None = None) -> DataFrame:
    """Recall of the approximate search against the exact one, per k and over all requests.

    Both searches share one cell layout. A request's recall is the share
    of its exact hits that the approximate search also returns; the
    ``k = null`` row summarises every request.
    """
    index = index_entries(spark, data_dir)
    cells = collection_cells(spark, index)
    requests = read_table(spark, data_dir, "rag_requests")
    asked, exact = search.shared_search(requests, index, cells, exact=True, extra_cols=())
    _, approx = search.shared_search(requests, index, cells, exact=False, n_probe=n_probe, extra_cols=())
    # Requests that share a query have its recall, so hits are compared once per query.
    per_query = exact.select("qid", "chunk_id").join(approx.select("qid", "chunk_id", F.lit(1).alias("found")), ["qid", "chunk_id"], "left") \
        .groupBy("qid").agg(F.count("*").cast("int").alias("k"), F.avg(F.coalesce("found", F.lit(0))).alias("recall"))
    return asked.join(per_query, "qid").rollup("k").agg(
        F.count("*").alias("n_requests"), F.avg("recall").alias("mean_recall"), F.min("recall").alias("min_recall"))


def search_latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, hits and exact median delivery delay per hour asked, for planning the service's capacity."""
    asked, hits = _shared_search(spark, data_dir, keep=("asked_at", "received_at"))
    delay = (F.unix_micros("received_at") - F.unix_micros("asked_at")) / F.lit(1_000_000.0)
    return asked.withColumn("delay", delay).join(hits.groupBy("qid").agg(F.count("*").alias("n")), "qid", "left") \
        .groupBy(F.date_trunc("hour", "asked_at").alias("asked_hour")).agg(
            F.count("*").alias("n_requests"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_hits"),
            F.percentile("delay", 0.5).alias("median_delay_seconds"))
