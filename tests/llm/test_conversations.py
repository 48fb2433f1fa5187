"""Conversation repair against an exhaustive search, on small invented conversations."""

import hashlib
import heapq
import random
import re

from feedlens.llm.conversations import RepairAutomaton, conversation_audits, repair_summary, repaired_turns, turns_in_order

# Made up: turns with all kinds of roles and faults.
ROLES = ["system", "user", "assistant", "tool", None, "User", "sys"]
WORDS = ["Yes.", "No!", "why", "Well?  \n", " \t ", "", None, "So. it", "fine."]


def faults(rows):
    """Letter of each turn (x: must go, upper case: truncated) and the number of blank, repeated and truncated ones."""
    seen, letters, counts = set(), "", [0, 0, 0]
    for role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        kind = 0 if not body else 1 if (role, text) in seen else 2 if body[-1] not in ".!?" else None
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += initial if kind is None else initial.upper() if kind == 2 else "x"
        if kind is not None:
            counts[kind] += 1
    return letters, counts


def cheapest(rows):
    """Least (cost, audit) and its repaired turns, by searching all edits in order of cost and audit."""
    letters, _ = faults(rows)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, made, turns = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", made):
            return cost, audit, turns
        state = (at, made[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", made):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, made + role[0], turns + ((role, ""),)))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, made, turns))
            if letters[at] != "x":
                extra = 3 * letters[at].isupper()
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, made + (role[:1] or "?"), turns + ((role, text),)))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, made + new[0], turns + ((new, text),)))


def expected(rows):
    """Summary of one conversation given as (turn, role, text) rows."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    turns = {t for t, _, _ in rows if t is not None}
    plain = [(r, x) for _, r, x in rows]
    cost, audit, made = cheapest(plain)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
    text = "\n".join(f"{r}:{x}" for r, x in made)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *faults(plain)[1], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_summaries_match_exhaustive_search(spark):
    rng = random.Random(4)
    talks = {i: [(rng.choice([None, *range(9)]), rng.choice(ROLES), rng.choice(WORDS)) for _ in range(rng.randint(1, 7))]
             for i in range(150)}
    talks[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    talks[200] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)]
    talks[201] = [(1, "user", "Again.")] * 40
    rows = [(c, t, r, x, 7) for c, turns in talks.items() for t, r, x in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies int")
    ids = table.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_summary(table, ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {c: expected(turns) for c, turns in talks.items()} | {999: nothing}
    audits = repair_summary(table.limit(0), ids.limit(0))
    assert audits.count() == 0


def test_repaired_turns_follow_the_grammar(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "assistant", "Anyone?"), (2, 0, "system", "Be brief."), (2, 1, "user", "")]
    turns = turns_in_order(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    made = repaired_turns(turns, conversation_audits(turns)).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in made] == [(1, 0, "user", "Hello."), (1, 1, "assistant", "Anyone?")]


def test_the_automaton_is_small():
    automaton = RepairAutomaton()
    assert len(automaton.before) < 100 and len(set(automaton.costs)) == len(automaton.costs)
    assert automaton.audit("") == (0, "") and automaton.audit("ua" * 5000) == (0, "K" * 10_000)
