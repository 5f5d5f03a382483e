"""Repair of conversations whose turns were lost, repeated, cut or given to the wrong speaker.

A well-formed conversation is empty, or an optional system turn followed by
user and assistant turns in pairs. The cheapest edits that make one are found
from the end of a conversation to its start: for each state that the turns so
far can be in, a cost vector holds the least cost of mending the rest. Less
its smallest entry, such a vector takes few different values. So the effect
of every block of three turns on every vector is computed once, and a
conversation is then mended block by block by looking it up.

To find the edits themselves, the blocks are opened one after another from
the start, against the direction in which costs were summed up. At each turn
the first edit, in the order of their letters, that still reaches the least
cost is taken; as each letter leads to one state, ties are settled for the
whole sequence of edits.

Texts stay where they are. One character per turn is gathered for each
conversation, as many as its result holds.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactum.llm.ordering import in_order
from pactum.llm.storage import stored

# Costs of the edits; a truncated turn that stays costs one more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLOCK = 3
ROLES = {"u": "user", "a": "assistant"}
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
END = (0, 2 * INSERT, INSERT, 0)
# The only speaker that can be inserted in each state.
OWED = "uuau"
# One symbol for each first letter of a role, other ones included, and each fault.
INITIALS, FAULTS = "sua?", ("none", "truncated", "delete")
SYMBOLS = dict(zip("abcdefghijkl", itertools.product(INITIALS, FAULTS)))
LEGAL = {"su", "ua", "au"}
# Turns whose symbols and edits are kept in one row.
PIECE = 1 << 16
EDITS = ("conv_id long, piece long, cost long, illegal long, audit string, "
         "changes array<struct<place: long, step: long, letter: string, role: string>>")


def _edits(symbol: str, state: int, after: tuple[int, ...]) -> Iterator[tuple[int, str, str, int]]:
    """Cost, letter, role and next state of the edits of one turn, in the order of their letters."""
    role, fault = SYMBOLS[symbol]
    yield DELETE + after[state], "D", "", state
    if fault != "delete":
        extra = TRUNCATED * (fault == "truncated")
        if role in NEXT[state]:
            yield extra + after[NEXT[state][role]], "K", "", NEXT[state][role]
        owed = OWED[state]
        yield REROLE + extra + after[NEXT[state][owed]], "R", owed, NEXT[state][owed]


def _before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost vector before a turn from the one after it."""
    costs = [min(cost for cost, *_ in _edits(symbol, state, after)) for state in range(4)]
    for state in (2, 3, 2, 0, 1):
        costs[state] = min(costs[state], INSERT + costs[NEXT[state][OWED[state]]])
    return tuple(costs)


def _normal(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def block_table() -> dict[tuple[str, tuple[int, ...]], tuple[tuple[int, ...], int]]:
    """For every block of up to three turns and every vector after it: the vector before it and the cost between them."""
    vectors, new = {END}, {END}
    while new:
        new = {_normal(_before(symbol, v))[0] for v in new for symbol in SYMBOLS} - vectors
        vectors |= new
    table = {("", v): (v, 0) for v in vectors}
    for size in range(1, BLOCK + 1):
        for block in map("".join, itertools.product(SYMBOLS, repeat=size)):
            for v in vectors:
                later, cost = table[block[1:], v]
                first, more = table[block[0], later] if size > 1 else _normal(_before(block, v))
                table[block, v] = first, cost + more
    return table


@cache
def _open(block: str, after: tuple[int, ...], state: int) -> tuple[tuple[tuple[int, str, str], ...], int]:
    """Place in the block, letter and role of the edits of one block, and the state that they end in."""
    costs = [after]
    for symbol in reversed(block):
        costs.append(_before(symbol, costs[-1]))
    edits = []
    for i, symbol in enumerate(block):
        here, later = costs[len(block) - i], costs[len(block) - i - 1]
        while True:
            owed = OWED[state]
            options = [*_edits(symbol, state, later), (INSERT + here[NEXT[state][owed]], "I", owed, NEXT[state][owed])]
            _, letter, role, to = min((o for o in options if o[0] == here[state]), key=lambda o: o[1])
            edits.append((i, letter, role))
            state = to
            if letter != "I":
                break
    return tuple(edits), state


def mend(symbols: str) -> tuple[int, Iterator[tuple[int, str, str]]]:
    """The least cost of mending a conversation, and its edits: turn, letter, and role if it is new.

    Of equally cheap sequences of edits, the one whose letters sort first.
    """
    table, vector, cost = block_table(), END, 0
    head = len(symbols) % BLOCK
    blocks = [symbols[:head]] * (head > 0) + [symbols[i:i + BLOCK] for i in range(head, len(symbols), BLOCK)]
    after = []
    for block in reversed(blocks):
        after.append(vector)
        vector, more = table[block, vector]
        cost += more

    def edits() -> Iterator[tuple[int, str, str]]:
        state, start = 0, 0
        for block, costs in zip(blocks, reversed(after)):
            found, state = _open(block, costs, state)
            for i, letter, role in found:
                yield start + i, letter, role
            start += len(block)
        while END[state]:
            yield start, "I", OWED[state]
            state = NEXT[state][OWED[state]]

    return cost + vector[0], edits()


def _mend_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the edits of each conversation, in pieces of bounded size."""
    change = pa.struct({"place": pa.int64(), "step": pa.int64(), "letter": pa.string(), "role": pa.string()})
    for batch in batches:
        for conv_id, first, symbols in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            cost, edits = mend(symbols)
            roles = "".join(SYMBOLS[s][0] for s in symbols)
            illegal = len(roles) - 1 - sum(roles.count(pair) for pair in LEGAL) if roles else 0
            for piece in itertools.count():
                part = list(itertools.islice(edits, PIECE))
                if piece and not part:
                    break
                changes = [(first + i, piece * PIECE + n, letter, ROLES.get(role))
                           for n, (i, letter, role) in enumerate(part) if letter != "K"]
                yield pa.RecordBatch.from_pydict({
                    "conv_id": pa.array([conv_id], pa.int64()), "piece": [piece], "cost": [0 if piece else cost],
                    "illegal": [0 if piece else illegal], "audit": ["".join(letter for _, letter, _ in part)],
                    "changes": pa.array([[dict(zip(("place", "step", "letter", "role"), c)) for c in changes]], pa.list_(change))})


def _joined(order: str, text: str):
    """Texts of a group's rows, one after another."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]), "")


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mend the conversations in ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) with the cheapest edits.

    Returns two tables. The first has a row per conversation: turn numbers
    missing between its first and last (``gaps``), turns that are ``blank``,
    ``duplicate`` (role and text occurred before) or ``truncated`` (no
    closing mark) by their first fault, neighbours whose roles may not follow
    each other (``illegal``), the ``cost`` of the edits, and their letters in
    order as ``audit``: Delete, Insert, Keep, Rerole. Blank and duplicate
    turns are always deleted. The second holds the mended turns: ``conv_id``,
    ``role`` and ``text``, in the order of ``place`` and ``step``.

    Turns are taken by number, null first, and equal numbers by role and
    text. A null text is blank, a null or unknown role must be changed or
    deleted, and rows without a ``conv_id`` are left out.
    """
    turns = messages.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # The hash settles the order of long texts, which would make heavy range bounds.
    turns = in_order(turns, [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.substring("text", 1, 100),
                             F.xxhash64("text")], "turns")
    said = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    seen = turns.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"), (said == "").alias("blank"),
                        (~F.substring(said, -1, 1).isin(*".!?")).alias("cut"),
                        F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("hash"))
    firsts = seen.groupBy("conv_id", "hash").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("cut"), "truncated")
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    kind = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    seen = seen.join(firsts, "place", "left").withColumn("fault", fault) \
        .withColumn("symbol", F.substring(F.lit("".join(SYMBOLS)), role * len(FAULTS) + kind + 1, F.lit(1)))
    faults = ("blank", "duplicate", "truncated")
    pieces = seen.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(
        F.min("place").alias("first"), _joined("place", "symbol").alias("symbols"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in faults))
    whole = stored(pieces.groupBy("conv_id").agg(
        F.min("first").alias("first"), _joined("piece", "symbols").alias("symbols"), *(F.sum(f).alias(f) for f in faults)), "turn-symbols")
    edits = stored(whole.select("conv_id", "first", "symbols").mapInArrow(_mend_all, EDITS), "turn-edits")
    gaps = turns.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    audits = edits.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), _joined("piece", "audit").alias("audit"))
    return gaps.join(whole.drop("first", "symbols"), "conv_id").join(audits, "conv_id"), _mended(turns, edits)


def _mended(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after their edits."""
    changes = edits.select("conv_id", F.explode("changes").alias("change")).select("conv_id", "change.*")
    inserted = changes.where("letter = 'I'").select("conv_id", "place", "step", "role", F.lit("").alias("text"))
    changed = changes.where("letter != 'I'").select("place", "letter", F.col("role").alias("new_role"))
    # Turns inserted before a turn share its place and come first.
    return turns.join(changed, "place", "left").where("letter IS NULL OR letter = 'R'") \
        .select("conv_id", "place", F.lit(2**62).alias("step"), F.coalesce("new_role", "role").alias("role"), "text").union(inserted)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if conv_id != current:
                done += [(current, digest.hexdigest())] if digest else []
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(("conv_id", "sha256"), zip(*done, strict=True), strict=True)))
    if digest:
        yield pa.RecordBatch.from_pydict({"conv_id": [current], "sha256": [digest.hexdigest()]})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text``, for mended ``turns``; one without turns has no row.

    A digest is made in order, so one task reads a conversation, as a stream
    of which it keeps nothing.
    """
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step") \
        .select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, sha256 string")
