"""Repair the structure of conversations with the cheapest edits.

A good conversation is an optional system turn followed by pairs of user and assistant turns, or empty.
Each turn becomes one letter (its role and fault), a conversation one word of such letters: its signature.
An automaton reads signatures from the end. Two endings share a node when they leave the same extra cost
for every state of the grammar, and then also the same best edits, so the minimal automaton has a
few dozen nodes for all conversations of any length. Cost-to-go and best edits are worked out once for
each node and grammar state, before any conversation is read; a conversation then takes two steps per turn.

A conversation is never held in memory. Its turns are sorted by Spark and streamed through a task, which
keeps one letter for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedlens.sources.stages import materialize

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# States of the grammar: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)   # the state after the one legal user or assistant turn
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
LETTERS = "xsuaoSUAO"  # x: must go; then role initials (o: any other), in upper case if truncated
LEGAL_PAIRS = ("su", "ua", "au")
SPACES = " \t-\r"      # a character class of what counts as blank
OUTPUT_ROWS = 1000


def row_edits(letter: str, following: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """Cheapest (cost to the end, edits, next state) for one turn in each grammar state, ties to the least edits.

    ``following`` is the cost-to-go of each state behind the turn. The options of a state begin
    with different edits, so comparing one turn's edits compares whole audits.
    """
    extra = TRUNCATED if letter.isupper() else 0
    best = []
    for state, nxt in enumerate(FOLLOWS):
        options = [(DELETE + following[state], "D", state)]
        if letter != "x":
            options.append((REROLE + extra + following[nxt], "R", nxt))
            if letter.lower() == ROLE_OF[nxt][0]:
                options.append((extra + following[nxt], "K", nxt))
            if letter.lower() == "s" and state == START:
                options.append((extra + following[SYSTEM], "K", SYSTEM))
        best.append(min(options))
    return with_inserts(best)


def with_inserts(best: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The options of each state when turns may be inserted first; more than two never pay."""
    for _ in range(2):
        best = [min(own, (INSERT + best[nxt][0], "I" + best[nxt][1], best[nxt][2])) for own, nxt in zip(best, FOLLOWS)]
    return best


class RepairAutomaton:
    """Reads signatures from the end; node 0 is the empty ending."""

    def __init__(self):
        never = 10 ** 6
        end = with_inserts([(0, "", START), (never, "", SYSTEM), (never, "", USER), (0, "", ASSISTANT)])
        self.last_edits = [edits for _, edits, _ in end]
        costs = [tuple(cost for cost, _, _ in end)]
        self.before: list[dict] = []  # for each node: letter -> (node of the longer ending, shared cost, edits by state)
        for following in costs:       # grows while it is read, until no node is new
            moves = {}
            for letter in LETTERS:
                edits = row_edits(letter, following)
                least = min(cost for cost, _, _ in edits)
                relative = tuple(cost - least for cost, _, _ in edits)
                if relative not in costs:
                    costs.append(relative)
                moves[letter] = (costs.index(relative), least, [(path, state) for _, path, state in edits])
            self.before.append(moves)
        self.costs = costs

    def audit(self, signature: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair of a conversation, the least in ASCII order among equals."""
        node, cost, nodes = 0, 0, bytearray()
        for letter in reversed(signature):
            nodes.append(node)
            node, shared, _ = self.before[node][letter]
            cost += shared
        cost += self.costs[node][START]
        state, edits = START, []
        for letter, node in zip(signature, reversed(nodes)):
            path, state = self.before[node][letter][2][state]
            edits.append(path)
        return cost, "".join(edits) + self.last_edits[state]


def turns_in_order(conversations: DataFrame) -> DataFrame:
    """Distinct turns of each conversation with what decides their faults, as a written table.

    Equal turns (of one number, role and text) are one row with a number of ``copies``; ``first`` tells
    whether the role and text have not occurred before. ``order`` sorts the turns of a conversation: by number,
    nulls first, then by role and digest of the text.
    """
    turns = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                  F.coalesce("text", F.lit(" ")).alias("text"))
             .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")))
    order = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"), "role",
                     F.md5(F.col("text").cast("binary")).alias("digest"))
    turns = materialize(turns.withColumn("order", order), "turns")
    firsts = (turns.groupBy("conv_id", "role", "order.digest").agg(F.min("order").alias("first_order"))
              .select(F.col("conv_id").alias("of"), "first_order"))
    # each turn meets at most one row: no conversation or text is a hot key here
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("order") == F.col("first_order"))
    return materialize(turns.join(firsts, same, "left").select(
        *turns.columns, F.col("first_order").isNotNull().alias("first")), "turns-in-order")


SUMMARY = StructType([StructField(n, LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                     + [StructField("audit", StringType())])


def conversation_audits(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns_in_order``: its faults and its cheapest repair.

    Columns: conv_id; gaps (numbers missing between the first and last turn), blank, duplicate and
    truncated turns (each turn's first fault), illegal (neighbours whose roles may not follow each
    other), cost, and audit: the edits in order (Keep, Rerole, Delete, Insert).
    """
    initial = F.substring("role", 1, 1)
    blank = ~F.col("text").rlike(f"[^{SPACES}]")
    cut = ~F.col("text").rlike(rf"[.!?][{SPACES}]*\z")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    rows = turns.select("conv_id", "order", "turn", "copies", initial.alias("initial"), blank.alias("blank"), "first",
                        F.when(blank | ~F.col("first"), "x").when(cut, F.upper(known)).otherwise(known).alias("letter"))
    schema = StructType([turns.schema["conv_id"], *SUMMARY.fields])
    automaton = RepairAutomaton()

    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, open_ = [], None, False
        for batch in batches:
            for conv, turn, copies, initial, blank, first, letter in zip(*(c.to_pylist() for c in batch.columns)):
                if not open_ or conv != current:
                    if open_:
                        done.append(close(current, seen, counts, letters))
                    current, open_ = conv, True
                    seen, counts, letters = [None, None, 0, None], [0, 0, 0, 0], bytearray()
                if turn is not None and turn != seen[1]:
                    seen[:3] = seen[0] if seen[2] else turn, turn, seen[2] + 1
                counts[0] += copies if blank else 0
                counts[1] += 0 if blank else copies - first
                counts[2] += letter.isupper()
                counts[3] += (seen[3] is not None and seen[3] + initial not in LEGAL_PAIRS) + copies - 1
                seen[3] = initial
                letters += letter.encode() + b"x" * (copies - 1)
            if len(done) >= OUTPUT_ROWS:
                yield pa.RecordBatch.from_pylist(done, to_arrow_schema(schema))
                done = []
        if open_:
            done.append(close(current, seen, counts, letters))
        yield pa.RecordBatch.from_pylist(done, to_arrow_schema(schema))

    def close(conv, seen: list, counts: list, letters: bytearray) -> dict:
        cost, audit = automaton.audit(letters.decode())
        gaps = seen[1] - seen[0] + 1 - seen[2] if seen[2] else 0
        return {"conv_id": conv, "gaps": gaps, "blank": counts[0], "duplicate": counts[1], "truncated": counts[2],
                "illegal": counts[3], "cost": cost, "audit": audit}

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "order")
            .select("conv_id", "turn", "copies", "initial", "blank", "first", "letter").mapInArrow(audits, schema))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: conv_id, position (from 0), role, text.

    The turns of a conversation stand together and in order. A conversation without turns left has no rows.
    """
    columns = ["conv_id", "copies", "role", "text", "audit"]
    heads = audits.select("conv_id", "audit", F.lit(False).alias("is_turn"))
    rows = (turns.select("conv_id", "order", "copies", "role", "text", F.lit(True).alias("is_turn"))
            .unionByName(heads, allowMissingColumns=True))
    schema = StructType([turns.schema["conv_id"], StructField("position", LongType()), StructField("role", StringType()),
                         StructField("text", StringType())])

    def edited(records: Iterator[tuple]) -> Iterator[tuple]:
        conv, audit, place, state, position = None, "", 0, START, 0
        for conv_id, copies, role, text, new_audit in records:
            if new_audit is not None:
                for _ in audit[place:]:                       # turns inserted at the end
                    state = FOLLOWS[state]
                    yield conv, position, ROLE_OF[state], ""
                    position += 1
                conv, audit, place, state, position = conv_id, new_audit, 0, START, 0
                continue
            for copy in range(copies):
                while audit[place] == "I":
                    state, place = FOLLOWS[state], place + 1
                    yield conv, position, ROLE_OF[state], ""
                    position += 1
                edit, place = audit[place], place + 1
                if edit == "D":
                    continue
                state = SYSTEM if edit == "K" and role[:1] == "s" else FOLLOWS[state]
                yield conv, position, role if edit == "K" else ROLE_OF[state], text
                position += 1
        for _ in audit[place:]:
            state = FOLLOWS[state]
            yield conv, position, ROLE_OF[state], ""
            position += 1

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r for b in batches for a in range(0, len(b), OUTPUT_ROWS)
                   for r in zip(*(c.to_pylist() for c in b.slice(a, OUTPUT_ROWS).columns)))
        yield from _batches(edited(records), schema)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "order")
            .select(*columns).mapInArrow(edit, schema))


def _batches(rows: Iterator[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    arrow, waiting = to_arrow_schema(schema), []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), arrow)], schema=arrow)

    for row in rows:
        waiting.append(row)
        if len(waiting) == OUTPUT_ROWS:
            yield batch()
            waiting = []
    if waiting:
        yield batch()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``repaired_turns``: its ``role:text`` turns joined by line feeds.

    The digest of a text needs the text in order, so one task reads a conversation, turn by turn.
    """
    schema = StructType([repaired.schema["conv_id"], StructField("repaired_sha256", StringType())])

    def digests(records: Iterator[tuple]) -> Iterator[tuple]:
        conv, state = None, None
        for conv_id, position, role, text in records:
            if position == 0:
                if state:
                    yield conv, state.hexdigest()
                conv, state = conv_id, hashlib.sha256()
            state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if state:
            yield conv, state.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(digests(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), schema)

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(run, schema)


def repair_summary(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for every conversation in ``conv_ids``.

    ``conversations`` has conv_id, turn, role and text. Nulls count as one space, a null conv_id as a
    conversation of its own. A conversation without turns gets zeros, an empty audit and the digest of an empty text.
    """
    turns = turns_in_order(conversations)
    audits = materialize(conversation_audits(turns), "audits")
    digests = conversation_digests(repaired_turns(turns, audits)).withColumnRenamed("conv_id", "repaired")
    audits = audits.withColumnRenamed("conv_id", "audited")
    counts = [F.coalesce(f.name, F.lit(0)).alias(f.name) for f in SUMMARY.fields[:-1]]
    return (conv_ids.select("conv_id").distinct()
            .join(audits, F.col("conv_id").eqNullSafe(F.col("audited")), "left")
            .join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")), "left")
            .select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))
