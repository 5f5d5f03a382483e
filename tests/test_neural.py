import random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pactum.operators import qa
from pactum.operators.neural import reader_scores


def test_few_texts_have_their_offsets_at_a_time(spark):
    def offsets(texts):
        assert len(texts) <= 64
        return [qa.token_offsets_of(text) for text in texts]

    rows = spark.range(0, 200, 1, 1).select(F.concat(F.lit("one "), "id").alias("text"), F.array(F.lit(0)).alias("qa"), F.array(F.lit(4)).alias("at"))
    found = rows.select("text", qa.locate_answers(offsets)("text", "qa", "at", "at").alias("o")).select("text", "o.*").collect()
    assert len(found) == 200
    assert all((r.begins, r.ends, r.h_ks, r.h_ke) == ([0, 4], [3, len(r.text)], [1], [1]) for r in found)


class Pairs:
    """One batch of question pairs, and what a function makes of it."""
    schema = StructType().add("article_id", "long").add("para_pos", "integer").add("qa_pos", "integer").add("question", "string").add("context", "string")
    rows = pd.DataFrame([(i, 0, 0, "which word", f"this word {i}") for i in range(1000)], columns=schema.names)

    def select(self, *_):
        return self

    def mapInPandas(self, run, _):
        return list(run(iter([self.rows])))


class Texts:
    """One batch of texts, and what a function makes of it."""
    schema = StructType().add("id", "long").add("text", "string")
    rows = pa.RecordBatch.from_pydict({"id": range(1000), "text": [None, *(f"text {i}" for i in range(1, 1000))]})

    def mapInArrow(self, run, _):
        return list(run(iter([self.rows])))
