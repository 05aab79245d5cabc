"""Conversation repair against an exhaustive search. All turns here are made up for the tests."""

import random
from functools import cache
from hashlib import sha256

import pytest

from pathwright.llm import queries, repair

SPACE = " \t\n\v\f\r"


def brute(rows):
    """Expected measures, cost, edits and digest of one conversation, by trying all edits."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    counts, seen, turns = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
    for _, role, text in rows:
        last = text.strip(SPACE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role, text, fault))
    due = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at, state, inserts):
        """Cheapest rest: cost, letters, turns. The state is the last role's initial."""
        ways = [(0, "", ())] if at == len(turns) and state in ("", "a") else []
        name = {"u": "user", "a": "assistant"}[due[state]]
        put = lambda rest, cost, letter, *turn: ways.append((rest[0] + cost, letter + rest[1], turn + rest[2])) if rest else None
        if inserts < 3:
            put(best(at, due[state], inserts + 1), 2, "I", f"{name}:")
        if at < len(turns):
            role, text, fault = turns[at]
            put(best(at + 1, state, 0), 3, "D")
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if role[:1] == due[state] or (role[:1] == "s" and state == ""):
                    put(best(at + 1, role[:1], 0), more, "K", f"{role}:{text}")
                put(best(at + 1, due[state], 0), 2 + more, "R", f"{name}:{text}")
        return min(ways, default=None)

    cost, audit, said = best(0, "", 0)
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *counts.values(), illegal, cost, audit, sha256("\n".join(said).encode()).hexdigest())


def conversation(rng, turns):
    out = []
    for turn in range(turns):
        role = rng.choice(["user", "assistant", "assistant", "user", "system", "tool"])
        out.append((rng.choice([turn, turn, turn + 50]), role, rng.choice(["Yes.", "No!", "cut", " \n", f"Turn {turn}?", f"Turn {turn}"])))
    return {(t, r): (t, r, x) for t, r, x in out}.values()  # no ties between different texts


@pytest.mark.parametrize("piece", [32, 3])
def test_matches_exhaustive_search(spark, piece, monkeypatch):
    rng = random.Random(5)
    found = {k: sorted(conversation(rng, rng.randrange(1, 14)), key=lambda r: (r[0], r[1])) for k in range(60)}
    found[None] = [(None, "user", "Who?"), (1, "assistant", "Me.")]
    found[100] = [(None, "user", "Hi."), (None, "user", "Hi.")]
    found[101] = [(5, "system", "Be brief.")]
    found[102] = [(t, "user" if t % 2 else "assistant", f"{t} says so.") for t in range(90)]
    rows = [(k, *row) for k, turns in found.items() for row in turns]
    rng.shuffle(rows)
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame(rows, schema)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    whole = repair.repair
    monkeypatch.setattr(repair, "repair", lambda turns: whole(turns, piece=piece))
    try:
        got = {r[0]: tuple(r[1:]) for r in queries.conversation_repairs(turns, turns).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for k, conversation_rows in found.items():
        assert got[k] == brute(conversation_rows), (k, conversation_rows)


def test_nulls_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    keys = spark.createDataFrame([(1, 0, "user", "x"), (2, 0, "user", "x")], schema)
    got = queries.conversation_repairs(spark.createDataFrame([(1, None, None, None)], schema), keys)
    nothing = sha256(b"").hexdigest()
    assert sorted(map(tuple, got.collect())) == [(1, 0, 1, 0, 0, 0, 3, "D", nothing), (2, 0, 0, 0, 0, 0, 0, "", nothing)]
    assert queries.conversation_repairs(keys.limit(0), keys.limit(0)).isEmpty()
