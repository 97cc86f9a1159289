"""Repaired conversations compared with a search over all edits.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from lakegate.llm import conversation_repair

SPACES = set(" \t\n\x0b\x0c\r")


def cheapest(rows: list[tuple]) -> tuple:
    """Faults and best edits of (turn, role, text) rows, by trying edits in the order of their cost and letters."""
    seen, faults = set(), ""
    for _, role, text in rows:
        shown = [c for c in text if c not in SPACES]
        faults += "b" if not shown else "d" if (role, text) in seen else "t" if shown[-1] not in ".!?" else "-"
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(waiting)
        if at == len(rows) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        chosen = [r for r in ("user", "assistant") if last + r[0] in ("u", "su", "ua", "au")]
        ways = [(cost + 2, edits + "I", at, r[0], (*out, f"{r}:")) for r in chosen]
        if at < len(rows):
            _, role, text = rows[at]
            ways.append((cost + 3, edits + "D", at + 1, last, out))
            if faults[at] in "t-":
                paid = cost + (faults[at] == "t")
                ways += [(paid + 2, edits + "R", at + 1, r[0], (*out, f"{r}:{text}")) for r in chosen]
                if last + role[:1] in ("s", "u", "su", "ua", "au") and role:
                    ways.append((paid, edits + "K", at + 1, role[0], (*out, f"{role}:{text}")))
        for way in ways:
            heapq.heappush(waiting, way)
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits, digest


def conversation(rng: random.Random, size: int) -> list[tuple]:
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    turns = sorted(rng.sample(range(-3 * size, 3 * size), size))
    return [(t, rng.choice(roles), rng.choice(["", " \t", f"Well {t}.", f"Well {t}", "Yes.", "No"])) for t in turns]


def test_repairs_match_trying_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "STRETCH", 8)
    rng = random.Random(5)
    talks = {i: conversation(rng, i % 40) for i in range(1, 200)}
    talks[None] = [(1, "user", "Hello."), (2, "assistant", "Hi, made-up user!")]
    talks[300] = [(None, "user", "No number."), (7, "user", "Twice."), (7, "user", "Twice."), (7, "user", "Twice.")]
    rows = [(c, t, r, x, "") for c, talk in talks.items() for t, r, x in talk]
    rng.shuffle(rows)
    rows += [(301, 1, None, None, ""), (301, 2, None, "Role is missing.", "")]
    talks[301] = [(1, " ", " "), (2, " ", "Role is missing.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, stretch string")
    found = {r[0]: tuple(r[1:]) for r in conversation_repair.repair(table).collect()}
    assert found == {c: cheapest(talk) for c, talk in talks.items() if talk}
    assert conversation_repair.repair(table.limit(0)).count() == 0


def test_long_conversations_are_solved_in_stretches(spark):
    rng = random.Random(6)
    talk = [(t, "user" if (t + (t > 2500)) % 2 else "assistant", f"Turn {t}.") for t in range(5000) if rng.random() > 0.01]
    table = spark.createDataFrame([(1, *row) for row in talk], "conv_id int, turn long, role string, text string")
    assert [tuple(r[1:]) for r in conversation_repair.repair(table).collect()] == [cheapest(talk)]
