"""Reader for question-answer corpus files in the nested JSON layout.

A corpus file is one JSON object ``{"data": [article, ...]}`` where an
article is ``{"title", "paragraphs": [{"context", "qas": [...]}]}``. The
reader returns the same article rows as the ``corpus_articles`` table, so
every job runs unchanged on raw corpus files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pactum.sources.tables import PARAGRAPH

def _as_in_files(kind: T.DataType) -> T.DataType:
    """The table's nested type with the files' name for a question's id."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_as_in_files(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField("id" if f.name == "qa_id" else f.name, _as_in_files(f.dataType)) for f in kind])
    return kind


ARTICLE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("paragraphs", _as_in_files(T.ArrayType(PARAGRAPH))),
])
CORPUS_FILE = T.StructType([T.StructField("data", T.ArrayType(ARTICLE))])


def _source_file(root: str) -> Column:
    """A file's path below ``root``, as in ``main/part1.json``."""
    folder = root.rstrip("/").rpartition("://")[2].removeprefix("file:").strip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    at = F.instr(path, F.lit(folder))
    return F.when(at > 0, F.substring(path, at + len(folder), F.length(path))) \
        .otherwise(F.substring_index(path, "/", -1)).alias("source_file")


def read_corpus_json(spark: SparkSession, root: str, one_article_per_line: bool = False) -> DataFrame:
    """Articles of all corpus JSON files below the folder ``root``, with their file and 0-based position.

    ``root`` may also be one file. ``source_file`` is the path below ``root``, so ``main/`` and ``heldout/``
    folders there are the corpora that the jobs tell apart.

    Whole-file JSON cannot be split, so large corpora should be stored one
    article per line (``one_article_per_line=True``), which Spark splits
    freely; positions then come from the line order within each file.
    """
    if one_article_per_line:
        raw = spark.read.schema(ARTICLE).option("mode", "FAILFAST").option("recursiveFileLookup", True).json(root)
        rows = raw.select(_source_file(root),
                          F.col("_metadata.file_block_start").alias("_block"),
                          F.monotonically_increasing_id().alias("_order"), "title", "paragraphs")
        # Within one split rows keep file order, and splits order by their offset: a row's
        # position is its index in its split plus the rows of the file's earlier splits,
        # so no file is ever sorted in one task.
        local = F.row_number().over(Window.partitionBy("source_file", "_block").orderBy("_order")) - 1
        counts = rows.groupBy("source_file", "_block").agg(F.count("*").alias("_n"))
        earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select("source_file", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
        placed = rows.withColumn("_local", local).join(offsets, ["source_file", "_block"])
        pos = F.col("_off") + F.col("_local")
        return placed.select(
            F.xxhash64("source_file", pos).alias("article_id"), "source_file",
            pos.cast("int").alias("article_pos"), "title",
            F.col("paragraphs").cast(T.ArrayType(PARAGRAPH)).alias("paragraphs"))
    raw = (spark.read.schema(CORPUS_FILE).option("multiLine", True).option("mode", "FAILFAST")
           .option("recursiveFileLookup", True).json(root))
    exploded = raw.select(_source_file(root),
                          F.posexplode("data").alias("article_pos", "article"))
    return exploded.select(
        F.xxhash64("source_file", "article_pos").alias("article_id"),
        "source_file", F.col("article_pos").cast("int").alias("article_pos"),
        F.col("article.title").alias("title"), F.col("article.paragraphs").cast(T.ArrayType(PARAGRAPH)).alias("paragraphs"))
