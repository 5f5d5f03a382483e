"""Places in the order of a whole table, found without sorting any group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pactum.llm.storage import stored

_BITS = 33  # what monotonically_increasing_id leaves for the place within a partition


def in_order(rows: DataFrame, order: Sequence[Column], job: str) -> DataFrame:
    """``rows``, stored once, with their ``place`` from 0 in the order of the whole table.

    A sort by ranges reads its rows twice, so costly columns should be stored before.
    """
    dealt = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), job) \
        .withColumn("part", F.shiftright("place", _BITS))
    # One row per partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("part").agg(F.count("*").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << _BITS) - 1))
    return dealt.join(F.broadcast(starts), "part").select(*rows.columns, place.alias("place"))
