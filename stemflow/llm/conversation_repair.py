"""Repair of damaged conversations at least cost, by dynamic programming over a grammar.

A conversation must read: perhaps a system message, then user and assistant in
turn, ending with the assistant. Each message becomes one symbol for its role
and fault. Re-Pair replaces the most frequent pairs of symbols by rules; what a
symbol or rule does is one small min-plus matrix, the cheapest edits from each
state of the expected pattern to each other. A rule's matrix is the product of
its two parts', so it is worked out once for all conversations that contain it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stemflow.session import work_root

BLANK = r"[\x20\x09-\x0D]"
LEAST_REPEATS = 4    # a pair must occur this often to become a rule

# Edits by their letters in an audit, and what they cost.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1        # for a message that stays although its end is missing

# States of the expected pattern: nothing yet, then after a system, a user and an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = (START, ASSISTANT)

# Symbols: the role's initial, "o" for another role, upper case if the end is missing, "x" if it must go.
SYMBOLS = "xsuaoSUAO"

Rope = "str | tuple"                   # an audit: its letters, or the ropes of its two halves
Matrix = "dict[tuple[int, int], tuple[int, Rope]]"


class Repair(NamedTuple):
    """One row per conversation, and the messages of the repaired conversations."""
    conversations: DataFrame
    messages: DataFrame


def letters(rope: Rope) -> Iterator[str]:
    """The letters of an audit from left to right."""
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting.extend((part[1], part[0]))


def _cheaper(one: tuple[int, Rope], other: tuple[int, Rope] | None) -> bool:
    """Whether ``one`` costs less, or the same with the smaller letter where they first differ."""
    if other is None or one[0] != other[0]:
        return other is None or one[0] < other[0]
    return next((a < b for a, b in zip(letters(one[1]), letters(other[1])) if a != b), False)


def _product(first: Matrix, second: Matrix) -> Matrix:
    best: Matrix = {}
    for (start, middle), (cost, audit) in first.items():
        for (left, end), (more, rest) in second.items():
            if left == middle:
                found = cost + more, (audit, rest)
                if _cheaper(found, best.get((start, end))):
                    best[start, end] = found
    return best


@cache
def symbol_matrix(symbol: str) -> Matrix:
    """The cheapest edits for one message, with messages inserted before it where that helps."""
    role, extra = symbol.lower(), TRUNCATED * symbol.isupper()
    kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role)
    best: Matrix = {}
    for start in range(4):
        state, inserted = start, ""
        while len(inserted) < 3:
            ways = [(state, COST[DELETE], DELETE)]
            if role != "x":
                ways.append((NEXT[state], COST[REROLE] + extra, REROLE))
            if kept == NEXT[state] or (kept == SYSTEM and state == START):
                ways.append((kept, COST[KEEP] + extra, KEEP))
            for end, cost, edit in ways:
                found = COST[INSERT] * len(inserted) + cost, inserted + edit
                if _cheaper(found, best.get((start, end))):
                    best[start, end] = found
            state, inserted = NEXT[state], inserted + INSERT
    return best


def closing_matrix() -> Matrix:
    """Messages inserted after the last one until the pattern is complete."""
    return {(START, START): (0, ""), (ASSISTANT, ASSISTANT): (0, ""), (USER, ASSISTANT): (COST[INSERT], INSERT),
            (SYSTEM, ASSISTANT): (2 * COST[INSERT], 2 * INSERT)}


def re_pair(sequences: list[str], least: int = LEAST_REPEATS) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """Compress sequences with common rules.

    Returns the compressed sequences and the rules. Numbers from 1 on stand
    for ``SYMBOLS``, and those after them for the rules in order.
    """
    codes = np.zeros(256, np.int64)
    codes[list(SYMBOLS.encode())] = range(1, len(SYMBOLS) + 1)
    held = codes[np.frombuffer("\n".join(sequences).encode(), np.uint8)]   # 0 parts the sequences
    rules: list[tuple[int, int]] = []
    while True:
        size = len(SYMBOLS) + len(rules) + 1
        pairs = held[:-1] * size + held[1:]
        pairs[(held[:-1] == 0) | (held[1:] == 0)] = 0
        kinds, counts = np.unique(pairs[pairs > 0], return_counts=True)
        if not len(kinds) or counts.max() < least:
            break
        pair = kinds[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        if pair // size == pair % size:   # in a run of one symbol, every second place
            runs = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
        if len(at) < 2:
            break
        rules.append((int(pair // size), int(pair % size)))
        held[at] = size
        held = np.delete(held, at + 1)
    return [part[part > 0].tolist() for part in np.split(held, np.flatnonzero(held == 0))], rules


def cheapest_repairs(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and audit of the cheapest repair of each symbol sequence."""
    compressed, rules = re_pair(sequences)
    matrices: list[Matrix | None] = [None, *map(symbol_matrix, SYMBOLS)]
    for left, right in rules:
        matrices.append(_product(matrices[left], matrices[right]))
    found = []
    for sequence in compressed:
        parts = [*(matrices[number] for number in sequence), closing_matrix()]
        while len(parts) > 1:   # in halves, so that long audits are seldom compared
            pairs = [_product(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(parts) - len(parts) % 2:]
        best = None
        for (start, end), way in parts[0].items():
            if start == START and end in COMPLETE and _cheaper(way, best):
                best = way
        found.append((best[0], "".join(letters(best[1]))))
    return found


def _with_repairs(conversations: DataFrame) -> DataFrame:
    """Add ``cost`` and ``audit`` to conversations with their ``symbols``."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                symbols = batch.column("symbols").dictionary_encode()
                repairs = cheapest_repairs(symbols.dictionary.to_pylist())
                costs, audits = zip(*(repairs[k] for k in symbols.indices.to_pylist()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(costs, pa.int64()), pa.array(audits)],
                                                 names=[*batch.schema.names, "cost", "audit"])

    schema = StructType([*conversations.schema.fields]).add("cost", "long").add("audit", "string")
    return conversations.mapInArrow(per_batch, schema)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> Repair:
    """Find each conversation's faults and repair it with the cheapest edits.

    A message's first fault counts: ``blank`` text, a ``duplicate`` of an
    earlier message, or a ``truncated`` end without ``.``, ``!`` or ``?``.
    Blank and duplicate messages must go; others may stay, get another role,
    or go, and empty ones may be inserted. Among the cheapest repairs the one
    with the smallest ``audit`` is taken.

    ``conversations`` holds ``conv_col``, ``gaps`` (turn numbers missing
    between the first and the last), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost``
    and ``audit``. ``messages`` holds ``conv_col``, ``step`` (the edit's place
    in the audit), ``edit``, ``role`` and ``text`` of what remains.

    Null roles and texts are read as one space. Messages go by turn, null
    turns first, and within a turn by role and text. An empty table gives
    empty results. Other columns are ignored. A conversation is put in order
    by one task, which holds a row at a time.
    """
    work_root(turns.sparkSession)
    space = F.lit(" ")
    said = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, space).alias("role"), F.coalesce(text_col, space).alias("text"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv", "role", "text").orderBy("turn")
    initial, before = F.substring("role", 1, 1), F.lag("turn").over(order)
    fault = (F.when(~F.col("text").rlike(f"[^{BLANK[1:]}"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(f"[.!?]{BLANK}*\\z"), "truncated"))
    symbol = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    judged = (said.repartition("conv").withColumn("copy", F.row_number().over(same))
              .withColumn("place", F.row_number().over(order))
              .withColumn("new_turn", F.col("turn").isNotNull() & (before.isNull() | (before != F.col("turn"))))
              .withColumn("follows", F.concat(F.lag(initial).over(order), initial))
              .withColumn("fault", fault)
              .withColumn("symbol", F.when(F.col("fault") == "truncated", F.upper(symbol))
                          .when(F.col("fault").isNull(), symbol).otherwise("x"))
              .drop("copy").checkpoint())

    in_order = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    faults = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    found = _with_repairs(judged.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"), *faults,
        F.count_if(~F.col("follows").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(in_order, lambda one: one.symbol), "").alias("symbols"))).checkpoint()

    steps = found.select("conv", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit != ''")
    in_audit = Window.partitionBy("conv").orderBy("step")
    steps = steps.withColumn("at", F.when(F.col("edit") != INSERT, F.count_if(F.col("edit") != INSERT).over(in_audit)))
    own = judged.select(F.col("conv").alias("its_conv"), "place", F.col("role").alias("old_role"), "text")
    messages = steps.where(F.col("edit") != DELETE).join(
        own, F.col("conv").eqNullSafe(F.col("its_conv")) & (F.col("at") == F.col("place")), "left")
    opening = (F.col("edit") == KEEP) & F.col("old_role").startswith("s")
    odd = F.count_if(~opening).over(in_audit) % 2 == 1
    role = F.when(F.col("edit") == KEEP, F.col("old_role")).when(odd, "user").otherwise("assistant")
    messages = messages.withColumn("role", role).select(
        F.col("conv").alias(conv_col), "step", "edit", "role", F.coalesce("text", F.lit("")).alias("text"))
    return Repair(found.drop("symbols").withColumnRenamed("conv", conv_col), messages)


def conversation_digests(messages: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's messages, written ``role:text`` on lines of their own.

    Messages pass one by one in the order of ``step``, so a conversation of
    any length takes no more memory than one message.
    """
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if digest is None or conv != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
                done = []
        if digest:
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip((current, digest.hexdigest()), types)], names=names)

    names, types = [conv_col, "repaired_sha256"], [pa.int64(), pa.string()]
    return (messages.repartition(conv_col).sortWithinPartitions(conv_col, "step")
            .select(F.col(conv_col).cast("long"), F.concat("role", F.lit(":"), "text").alias("line"))
            .mapInArrow(per_batch, f"`{conv_col}` long, repaired_sha256 string"))
