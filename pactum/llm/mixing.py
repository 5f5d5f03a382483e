"""Mixing sources to target weights by systematic sampling.

Every source gets a target: its share, by weight, of the words the mix is to
hold, but at most a few times its own size. What a source can't take is
shared out again among the others. A source's documents then all have the
same expected number of copies, target over size. They are put in order of
size, their expected copies are summed up from the first on, one random
offset is added per source, and a document is taken once for every whole
number that the sum passes at it. Neighbours in this order are alike in size,
so the words taken from a source differ from its target by less than its
longest document.

No step sorts or counts a source in one task: places in the order come from
a sort over all documents, however large a source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactum.llm.ordering import in_order
from pactum.llm.storage import stored

WEIGHTS = (3.0, 1.0, 2.0)
# Words in the mix for each word of the corpus, and the most copies of a document.
SHARE, MOST = 1.5, 2


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with the words that the mix should take of each as ``target``.

    Sources in code point order, null last, have the ``weights`` in turn.
    Together they get ``share`` times all words, none more than ``most``
    times its own.
    """
    order = [F.col("source").isNull(), F.col("source")]
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    weighed = in_order(sources, order, "mix-sources").withColumn("weight", weight).drop("place")
    most_words = F.col("source_size") * float(most)
    wanted = float(share) * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:
        # Words per unit of weight, after the sources that are full at the last level took all they can.
        at_most = most_words <= level * F.col("weight")
        n, taken, rest = weighed.agg(F.count_if(at_most), F.sum(F.when(at_most, most_words)),
                                     F.sum(F.when(~at_most, F.col("weight")))).first()
        if n == full or not rest:
            return weighed.withColumn("target", F.least(most_words, level * F.col("weight"))).drop("weight")
        level, full = (wanted - (taken or 0.0)) / rest, n


def copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST,
           seed: int = 42) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``; other columns are ignored).

    Returns ``doc_id``, ``size`` in words, the ``source_size`` and ``target``
    of its source, the words ``taken`` (copies times size), ``copies`` and a
    ``row_key`` that equal rows share. Null texts are empty, null sources form
    one, null ids and repeated rows are kept, and the same input and ``seed``
    give the same mix.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size"), F.xxhash64("doc_id", "source", "text").alias("row_key")),
                   "mix-words")
    order = [F.col("source").isNull(), F.col("source"), F.col("size"), F.col("row_key")]
    placed = in_order(sized, order, "mix-documents")
    sources = stored(placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first")), "mix-sizes")
    targets = source_targets(sources, weights, share, most).withColumnRenamed("source", "of")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # Sixteen bits, so that the sums below stay exact where the rate is whole.
    offset = F.pmod(F.xxhash64(F.lit(seed), "of"), F.lit(1 << 16)) / float(1 << 16)
    rank = F.col("place") - F.col("first")
    passed = F.floor(rate * (rank + 1) + offset) - F.floor(rate * rank + offset)
    return placed.join(targets, F.col("source").eqNullSafe(F.col("of"))) \
        .withColumn("copies", F.least(passed, F.lit(most))) \
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "row_key")


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``copies``, called with the same arguments, says."""
    key = F.xxhash64("doc_id", "source", "text")
    times = copies(docs, **how).groupBy("row_key").agg(F.sum("copies").alias("times")).where("times > 0")
    one = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("row_key")).dropDuplicates(["row_key"])
    return one.join(times, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))).select("doc.*")
