"""Repair of the turn structure of conversations with the cheapest edits.

A sound conversation starts with at most one system message, and then user and assistant take turns
until an answer of the assistant ends it.  Every message is kept, given another role or deleted, and
empty messages can be inserted.  Blank and repeated messages are always deleted.

What the rest of a conversation costs depends only on what may come next: one of four states.  So the
costs are worked out backwards, but only kept at checkpoints, and each block between two checkpoints
is worked out again while the edits are read off forwards.  Long conversations are cut into sections
of turns, each repaired in a task of its own; their checkpoints are small tables that Spark carries
from section to section.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.session import work_dir

#: States: nothing yet, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after each state's next user or assistant, and the state that a role leads to from those where it may stand.
TURN = (USER, USER, ASSISTANT, USER)
MAY_STAND = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLE = {USER: "user", ASSISTANT: "assistant"}
RENAMED, DELETED, INSERTED, CUT_OFF = 1, 2, 5, 5
NEVER = 1 << 40
BLANKS = " \t\n\v\f\r"
#: Characters of repaired text that leave a task at a time.
CHARACTERS = 1 << 20


def with_inserts(costs: list[int]) -> list[int]:
    """The costs when empty messages may be inserted first."""
    for _ in STATES:
        costs = [min(costs[s], INSERTED + costs[TURN[s]]) for s in STATES]
    return costs


END = with_inserts([0, NEVER, NEVER, 0])


def choices(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next state for a message; in order of the edits' letters.

    A code is ``-`` for a message that must go, or the initial of its role; in capitals if it is cut off.
    """
    yield "D", DELETED, state
    if code != "-":
        more = CUT_OFF if code.isupper() else 0
        if (then := MAY_STAND.get(code.lower(), {}).get(state)) is not None:
            yield "K", more, then
        yield "R", RENAMED + more, TURN[state]


def before(code: str, after: list[int]) -> list[int]:
    """The costs before a message, from those after it."""
    return with_inserts([min(cost + after[then] for _, cost, then in choices(code, s)) for s in STATES])


def start_costs(codes: str, after: list[int]) -> list[int]:
    for code in reversed(codes):
        after = before(code, after)
    return after


def edits(codes: str, state: int, after: list[int], last: bool) -> tuple[str, int, int]:
    """The cheapest edits, of equal ones the least in ASCII order, with their cost and the state they end in."""
    size = isqrt(len(codes)) + 1
    starts = range(0, len(codes), size)
    marks = [after]
    for at in reversed(starts):
        marks.append(start_costs(codes[at : at + size], marks[-1]))
    out, total = [], 0
    for at, mark in zip(starts, reversed(marks[:-1])):
        block = codes[at : at + size]
        costs = [mark]
        for code in reversed(block):
            costs.append(before(code, costs[-1]))
        for i, code in enumerate(block):
            here, then = costs[len(block) - i], costs[len(block) - i - 1]
            while True:
                ways = [*choices(code, state)]
                options = [ways[0], ("I", INSERTED, TURN[state]), *ways[1:]]
                edit, cost, state_then = next(o for o in options if o[1] + (here if o[0] == "I" else then)[o[2]] == here[state])
                out.append(edit)
                total, state = total + cost, state_then
                if edit != "I":
                    break
    while last and state not in (START, ASSISTANT):
        out.append("I")
        total, state = total + INSERTED, TURN[state]
    return "".join(out), total, state


def faults(messages: list) -> Iterator[str]:
    """The first fault of every message, or an empty string."""
    seen = set()
    for m in messages:
        text = m.text.rstrip(BLANKS)
        yield "blank" if not text else "duplicate" if m.known or (m.role, m.text) in seen else "" if text[-1] in ".!?" else "truncated"
        seen.add((m.role, m.text))


def codes_of(messages: list, found: list[str]) -> str:
    initial = lambda m: m.role[:1] if m.role[:1] in MAY_STAND else "x"
    return "".join("-" if f in ("blank", "duplicate") else initial(m).upper() if f else initial(m) for m, f in zip(messages, found))


def repaired_text(messages: list, audit: str, state: int) -> str:
    """The messages after the edits, each as ``role:text``, joined by newlines."""
    lines, rest = [], iter(messages)
    for edit in audit:
        m = None if edit == "I" else next(rest)
        if edit != "D":
            lines.append(f"{m.role if edit == 'K' else ROLE[TURN[state]]}:{m.text if m else ''}")
            state = MAY_STAND[m.role[0]][state] if edit == "K" else TURN[state]
    return "\n".join(lines)


def sections_of(batches: Iterator[pd.DataFrame]) -> Iterator[list]:
    """The messages of each section in a sorted partition."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, messages in groupby(rows, lambda m: (m.conv, m.section)):
        yield list(messages)


REPAIRED = (
    "conv string, section bigint, alone boolean, audit string, repaired string, cost bigint, blank bigint, duplicate bigint,"
    " truncated bigint, illegal bigint, first string, last string"
)


def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, out, held = [c.split()[0] for c in REPAIRED.split(",")], [], 0
    for messages in sections_of(batches):
        m, found = messages[0], list(faults(messages))
        audit, cost, _ = edits(codes_of(messages, found), m.state, list(m.after), m.ends)
        roles = [x.role[:1] for x in messages]
        wrong = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        text = repaired_text(messages, audit, m.state)
        out.append((m.conv, m.section, m.alone, audit, text, cost, *map(found.count, ("blank", "duplicate", "truncated")), wrong, roles[0], roles[-1]))
        held += len(text)
        if held >= CHARACTERS:
            yield pd.DataFrame(out, columns=columns)
            out, held = [], 0
    yield pd.DataFrame(out, columns=columns)


def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The codes of each section, and what leads from each state before it to each one after it."""
    for messages in sections_of(batches):
        codes = codes_of(messages, list(faults(messages)))
        ways = [start_costs(codes, [0 if s == end else NEVER for s in STATES]) for end in STATES]
        yield pd.DataFrame({"conv": [messages[0].conv], "section": [messages[0].section], "codes": [codes], "ways": [sum(ways, [])]})


def costs_after(sections: pd.DataFrame) -> pd.DataFrame:
    """The checkpoints of a conversation: the costs after each of its sections."""
    sections, after, out = sections.sort_values("section", ascending=False), END, []
    for ways in sections["ways"]:
        out.append(after)
        after = with_inserts([min(ways[4 * end + s] + after[end] for end in STATES) for s in STATES])
    return sections[["conv", "section", "codes"]].assign(after=out, ends=[True] + [False] * (len(out) - 1))


def leads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The state after a section for each state before it."""
    for batch in batches:
        ends = [[edits(r.codes, s, list(r.after), False)[2] for s in STATES] for r in batch.itertuples(index=False)]
        yield batch[["conv", "section", "after", "ends"]].assign(leads=ends)


def states_before(sections: pd.DataFrame) -> pd.DataFrame:
    sections, state, out = sections.sort_values("section"), START, []
    for then in sections["leads"]:
        out.append(state)
        state = int(then[state])
    return sections[["conv", "section", "after", "ends"]].assign(state=out)


def in_order(messages: DataFrame) -> DataFrame:
    """Every section in one partition, its messages by turn (nulls first); equal turns by role and text."""
    return messages.repartition("conv", "section").sortWithinPartitions("conv", "section", "turn", "role", "text")


def repair_conversations(turns: DataFrame, section_turns: int = 1_000) -> DataFrame:
    """The repaired text, edits and faults of every conversation, from ``conv_id``, ``turn``, ``role`` and ``text``.

    ``audit`` has a letter for each edit: Delete, Insert, Keep, Rename.  ``repaired`` has a line
    ``role:text`` for each message.  A conversation has one row for every ``section_turns`` turn numbers;
    ``alone`` says that it has no other.  Null roles and texts count as one space, and rows without a
    ``conv_id`` as one conversation.  Other columns are ignored.
    """
    spark, path = turns.sparkSession, work_dir(turns.sparkSession, "conversation_repair")
    messages = turns.select(
        F.col("conv_id").cast("string").alias("conv"), F.coalesce(F.floor(F.col("turn") / section_turns), F.lit(-(2**62))).alias("section"),
        F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")],
    ).withColumn("digest", F.md5(F.concat_ws("\0", "role", "text")))
    span = [F.min("section").alias("low"), F.max("section").alias("high")]
    # Both tables are empty unless a conversation has several sections.
    messages.groupBy("conv").agg(*span).where("low < high").select("conv").write.parquet(f"{path}/long")
    long = spark.read.parquet(f"{path}/long")
    is_long = messages["conv"].eqNullSafe(long["conv"])
    whole = messages.join(long, is_long, "left_anti").drop("digest").withColumns({
        "known": F.lit(False), "alone": F.lit(True), "ends": F.lit(True), "state": F.lit(START), "after": F.array(*map(F.lit, END)).cast("array<bigint>"),
    })
    parts = messages.join(long, is_long, "left_semi")
    parts.groupBy("conv", "digest").agg(*span).where("low < high").select("conv", "digest", "low").write.parquet(f"{path}/again")
    again = spark.read.parquet(f"{path}/again").toDF("c", "d", "low")
    parts = parts.join(again, parts["conv"].eqNullSafe(again["c"]) & (parts["digest"] == again["d"]), "left")
    parts = parts.withColumn("known", F.coalesce(F.col("low") < F.col("section"), F.lit(False))).drop("c", "d", "low", "digest")
    marks = in_order(parts).mapInPandas(coded, "conv string, section bigint, codes string, ways array<bigint>")
    mark = "conv string, section bigint, after array<bigint>, ends boolean"
    marks = marks.groupBy("conv").applyInPandas(costs_after, "conv string, section bigint, codes string, after array<bigint>, ends boolean")
    marks = marks.repartition("conv", "section").mapInPandas(leads, f"{mark}, leads array<int>")
    marks.groupBy("conv").applyInPandas(states_before, f"{mark}, state int").write.parquet(f"{path}/marks")
    marks = spark.read.parquet(f"{path}/marks").withColumnsRenamed({"conv": "c", "section": "s"})
    parts = parts.join(marks, parts["conv"].eqNullSafe(marks["c"]) & (parts["section"] == marks["s"])).drop("c", "s").withColumn("alone", F.lit(False))
    done = in_order(whole).mapInPandas(repaired, REPAIRED).unionByName(in_order(parts).mapInPandas(repaired, REPAIRED))
    return done.withColumn("conv_id", F.col("conv").cast(turns.schema["conv_id"].dataType)).drop("conv")


def long_digests(sections: DataFrame) -> DataFrame:
    """SHA-256 of the repaired text of conversations with several sections, read one section at a time."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for conv, mine in groupby(rows, lambda r: r.conv):
            made, begun = hashlib.sha256(), False
            for row in mine:
                made.update((b"\n" if begun else b"") + row.repaired.encode())
                begun = True
            yield pd.DataFrame({"conv": [conv], "digest": [made.hexdigest()]})

    texts = sections.where("not alone and repaired <> ''").select(F.col("conv_id").cast("string").alias("conv"), "section", "repaired")
    return texts.repartition("conv").sortWithinPartitions("conv", "section").mapInPandas(digests, "conv string, digest string")


def conversation_reports(turns: DataFrame, ids: DataFrame, section_turns: int = 1_000) -> DataFrame:
    """One row for every conversation named in ``ids`` (column ``conv_id``): faults, edits, their cost and a digest.

    ``gaps`` counts the turn numbers that are missing between the first and the last one, ``illegal``
    the neighbours whose roles do not follow each other.  ``repaired_sha256`` is that of the repaired text.
    Conversations without turns have zeros, no edits and the digest of an empty text.
    """
    spark, path = turns.sparkSession, work_dir(turns.sparkSession, "conversation_reports")
    repair_conversations(turns, section_turns).write.parquet(path)
    sections = spark.read.parquet(path)
    counts = ("cost", "blank", "duplicate", "truncated", "illegal")
    part = F.when(F.col("section").isNotNull(), F.struct("section", "audit", "first", "last"))
    rows = sections.withColumn("digest", F.when(F.col("alone"), F.sha2("repaired", 256))).drop("repaired")
    rows = rows.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    known = rows.groupBy("conv_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.max("digest").alias("digest"), F.array_sort(F.collect_list(part)).alias("parts")
    )
    numbers = turns.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    late = long_digests(sections)
    known = known.join(numbers.withColumnRenamed("conv_id", "c"), F.col("conv_id").eqNullSafe(F.col("c")), "left")
    known = known.join(late.toDF("l", "late"), F.col("conv_id").cast("string").eqNullSafe(F.col("l")), "left")
    edges = F.expr("zip_with(slice(parts, 1, greatest(size(parts) - 1, 0)), slice(parts, 2, greatest(size(parts), 1)), (a, b) -> a.last || b.first)")
    between = F.size(F.filter(edges, lambda x: ~x.isin("su", "ua", "au")))
    whole: dict[str, Column] = {"gaps": F.coalesce("gaps", F.lit(0)), "illegal": F.col("illegal") + between}
    return known.select(
        "conv_id", *[whole.get(c, F.col(c)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_join("parts.audit", "").alias("audit"), F.coalesce("digest", "late", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
