"""Chat logs as training texts, without the snapshots that longer logs contain.

Chat services log a conversation again after every turn, so most logged
conversations are the beginning of another one. Every conversation gets a
rolling hash per turn; one whose last hash is another's hash at an earlier
turn is a snapshot of it. Only hashes are compared: the turns themselves are
gathered and rendered once it is known which conversations none continues,
and of equal ones only for the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactum.llm.storage import stored

# Hashes that a task returns at once.
PIECE = 1 << 16


def _prefix_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the hash of each beginning of a conversation, from one turn to all of them."""
    for batch in batches:
        for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
            so_far, turns = hashlib.sha256(), turns.values
            for start in range(0, len(turns), PIECE):
                hashes = []
                for said in turns.slice(start, PIECE).field("said").to_pylist():
                    so_far.update(said)
                    hashes.append(so_far.digest())
                n = range(start + 1, start + 1 + len(hashes))
                yield pa.RecordBatch.from_pydict({
                    "conv_id": pa.array([conv_id] * len(hashes), pa.int64()), "n_turns": pa.array(n, pa.int32()),
                    "whole": [i == len(turns) for i in n], "hash": pa.array(hashes, pa.binary())})


def render(turns: Column) -> Column:
    """Turns as one text: each role on a line of its own, its words, and an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>\n"))), "")


def maximal_conversations(messages: DataFrame) -> DataFrame:
    """The conversations in ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) that no other one continues.

    Returns ``conv_id``, ``n_turns`` and the rendered ``text``. Turns are put
    in order, null first, and those with equal numbers by role and a hash of
    the text; rows written twice count once; a null role or text is empty.
    Rows without a ``conv_id`` belong to no conversation. Among equal
    conversations the smallest id stays.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turns = messages.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), said.alias("said"), text.alias("text"))

    def gathered(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", *columns))).alias("turns"))

    hashes = stored(gathered(turns, "said").mapInArrow(_prefix_hashes, "conv_id long, n_turns int, whole boolean, hash binary"),
                    "conversation-hashes")
    firsts = hashes.where("whole").groupBy("hash").agg(F.min("conv_id").alias("conv_id"))
    kept = firsts.join(hashes.where("NOT whole").select("hash").distinct(), "hash", "left_anti")
    return gathered(turns.join(kept, "conv_id", "left_semi"), "said", "text") \
        .select("conv_id", F.size("turns").alias("n_turns"), render(F.col("turns")).alias("text"))
