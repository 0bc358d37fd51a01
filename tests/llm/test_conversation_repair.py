"""Conversation repair: compared with a search through all edits.  All turns are made up for the tests."""

import hashlib
import re
from functools import cache

import numpy as np
import pytest

from eddy.llm import conversation_repair


def cheapest(roles, gone, cut):
    """The least (cost, edits) that give a sound order of roles, tried one by one."""

    @cache
    def rest(i, made, inserted):
        found = [(0, "")] if i == len(roles) and re.fullmatch("(s?(ua)+)?", made) else []
        grow = lambda role: (made + role)[-1:] if (made + role).endswith(("s", "u", "a")) else ""
        fits = lambda role: {"": role in "su", "s": role == "u", "u": role == "a", "a": role == "u", "ua": role == "u"}[made]
        step = lambda role: "ua" if made == "u" else grow(role)
        tries = []
        if inserted < 3:
            tries += [("I", 5, i, step(r), inserted + 1) for r in "ua" if fits(r)]
        if i < len(roles):
            tries.append(("D", 2, i + 1, made, 0))
            if not gone[i]:
                tries += [("K", 5 * cut[i], i + 1, step(roles[i]), 0)] if roles[i] in "sua" and fits(roles[i]) else []
                tries += [("R", 1 + 5 * cut[i], i + 1, step(r), 0) for r in "ua" if fits(r)]
        for edit, cost, *then in tries:
            more = rest(*then)
            found += [(cost + more[0], edit + more[1])] if more else []
        return min(found, default=None)

    return rest(0, "", 0)


def by_hand(rows):
    """The report of one conversation from its (turn, role, text) rows."""
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    blank = [not x.strip(" \t\n\v\f\r") for _, _, x in rows]
    again = [not b and (r, x) in [(a, c) for _, a, c in rows[:i]] for i, ((_, r, x), b) in enumerate(zip(rows, blank))]
    cut = [not b and not d and x.rstrip(" \t\n\v\f\r")[-1] not in ".!?" for (_, _, x), b, d in zip(rows, blank, again)]
    roles = [r[0] for _, r, _ in rows]
    cost, audit = cheapest(tuple(roles), tuple(map(max, blank, again)), tuple(cut))
    lines, rest = [], iter(rows)
    for edit in audit:
        row = None if edit == "I" else next(rest)
        if edit != "D":
            lines.append((row[1] if edit == "K" else "assistant" if lines and lines[-1][0] == "u" else "user") + ":" + (row[2] if row else ""))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return gaps, sum(blank), sum(again), sum(cut), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("section_turns", [1_000, 3])
def test_reports_equal_a_full_search(spark, section_turns):
    rng = np.random.default_rng(section_turns)
    pick = lambda values, odds: values[int(rng.choice(len(values), p=odds))]
    talks = {}
    for conv in range(60):
        turns = [int(t) for t in np.sort(rng.integers(0, 14, rng.integers(1, 11)))]
        talks[conv] = [
            (pick([t, None], [0.93, 0.07]), pick(["user", "assistant", "system", None, "tool"], [0.42, 0.38, 0.1, 0.05, 0.05]),
             pick([f"Line {rng.integers(5)}.", f"open {rng.integers(9)}", " \n", "", None, "Ça va ? \t"], [0.6, 0.2, 0.05, 0.05, 0.05, 0.05]))
            for t in turns
        ]
    talks[100] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(40)]
    rows = [(conv, t, role, text, "x") for conv, mine in talks.items() for t, role, text in mine]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, section string")
    ids = spark.createDataFrame([(c,) for c in [*talks, 100, 500]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in conversation_repair.conversation_reports(frame, ids, section_turns).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: by_hand(mine) for c, mine in talks.items()} | {500: empty}


def test_long_texts_missing_ids_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 0, "user", "x" * 300_000 + "."), (None, 1, "assistant", "Yes.")]
    frame = spark.createDataFrame(rows, schema)
    got = conversation_repair.conversation_reports(frame, frame.select("conv_id")).collect()
    assert [tuple(r) for r in got] == [(None, *by_hand([r[1:] for r in rows]))]
    assert conversation_repair.conversation_reports(frame.limit(0), frame.limit(0)).count() == 0
