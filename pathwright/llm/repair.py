"""Repair of conversations: the cheapest edits that make the roles of the turns alternate.

A sound conversation has the roles ``(system? (user assistant)+)?``. Each turn is kept (``K``, free),
given the role that is due, user or assistant (``R``, 2), or deleted (``D``, 3; blank turns and repeats
must be), and an empty turn can be inserted anywhere (``I``, 2). A truncated turn that stays adds 1. Of
equally cheap repairs, the one whose letters come first in ASCII order is the answer.

Iterative-deepening A* finds it: a depth-first search tries the edits in ASCII order below a cost
bound, which rises until a path is accepted; the first one is the answer. A table of failed states
holds what is known of the cost that remains from them.

A conversation can hold any share of all turns. Turns are sorted over the cluster, and each task cuts
its range into pieces of ``PIECE`` turns. Where a conversation continues in another piece, the search
runs for each role that may come before and after it, and the pieces are joined by these.

Turns are ordered by ``turn`` (NULL first), then by role and text (its first 64 code points and a hash). NULL roles and texts
count as empty, and the turns without a conversation key form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathwright.sources.storage import stored

PIECE = 32
SPACE = " \t\n\v\f\r"
#: States by the role that came last: none, system, user, assistant. END: the conversation is over.
START, SYSTEM, USER, ASSISTANT, END = range(5)
STATES = (START, SYSTEM, USER, ASSISTANT)
#: The state after a turn with the role that is due.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
LEGAL = {"su", "ua", "au"}
MUST_GO, CUT_SHORT = 3, 1

COUNTS = ("blank", "duplicate", "truncated", "illegal")
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
MOVES = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
PATH = pa.list_(pa.struct([("place", pa.int64()), ("before", pa.int32()), ("edits", pa.string())]))
PIECES = [("place", pa.int64()), ("turns", TURNS), ("first_turn", pa.int64()), ("last_turn", pa.int64()),
          ("turn_count", pa.int64()), ("first_role", pa.string()), ("last_role", pa.string()), ("moves", MOVES),
          *((name, pa.int64()) for name in COUNTS)]
WHOLE = pa.struct([("gaps", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("cost", pa.int64()),
                   ("audit", pa.string()), ("path", PATH)])


def kept_state(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role, or None where that role can't follow."""
    if state == START and initial == "s":
        return SYSTEM
    return DUE[state] if initial == INITIALS[DUE[state]] else None


def reachable(turns: list[tuple[str, int]], before: int, after: int) -> bool:
    """Whether edits can lead from one state to the other. Only a turn that stays can be a system's."""
    if after == SYSTEM and before == START:
        return any(initial == "s" and fault != MUST_GO for initial, fault in turns)
    return after == before or after in (USER, ASSISTANT, END)


def cheapest(turns: list[tuple[str, int]], start: int, goal: int) -> tuple[int, str]:
    """Cost and letters of the best edits that lead from ``start`` to ``goal``. A turn is its role's
    initial and the least it costs: ``MUST_GO``, ``CUT_SHORT`` or 0."""
    least = [0]
    for _, fault in reversed(turns):
        least.append(least[-1] + fault)
    least.reverse()
    remaining: dict[tuple[int, int], int] = {}  # of failed states: what at least is still to pay
    excess = 0

    def search(at: int, state: int, budget: int) -> str | None:
        nonlocal excess
        need = remaining.get((at, state), least[at])
        if need > budget:
            excess = min(excess, need - budget)
            return None
        if at == len(turns):
            if state == goal or (goal == END and state in (START, ASSISTANT)):
                return ""
            choices = [("I", 2, at, DUE[state])] if goal == END else []
        else:
            initial, fault = turns[at]
            choices = [("D", 3, at + 1, state), ("I", 2, at, DUE[state])]
            if fault != MUST_GO:
                if (kept := kept_state(state, initial)) is not None:
                    choices.append(("K", fault, at + 1, kept))
                choices.append(("R", 2 + fault, at + 1, DUE[state]))
        for letter, cost, then, after in choices:
            if (rest := search(then, after, budget - cost)) is not None:
                return letter + rest
        remaining[at, state] = budget + 1
        return None

    bound = least[0]
    while True:
        excess = 1 << 60
        if (edits := search(0, start, bound)) is not None:
            return bound, edits
        bound += excess


def _piece(conversation: object, place: int, rows: list[tuple], opens: bool, closes: bool) -> dict:
    """Summary and repairs of successive turns: (turn, role, text, seen before)."""
    counts = dict.fromkeys(COUNTS, 0)
    turns = []
    for _, role, text, seen in rows:
        said = text.rstrip(SPACE)
        fault = "blank" if not said else "duplicate" if seen else "truncated" if said[-1] not in ".!?" else None
        if fault:
            counts[fault] += 1
        turns.append((role[:1], 0 if fault is None else CUT_SHORT if fault == "truncated" else MUST_GO))
    counts["illegal"] = sum(a[0] + b[0] not in LEGAL for a, b in zip(turns, turns[1:]))
    numbers = [row[0] for row in rows if row[0] is not None]
    found = []
    for before in (START,) if opens else STATES:
        for after in (END,) if closes else STATES:
            if reachable(turns, before, after):
                cost, edits = cheapest(turns, before, after)
                found.append({"before": before, "after": after, "cost": cost, "edits": edits})
    return {"conversation": conversation, "place": place, "turns": [{"role": r[1], "text": r[2]} for r in rows],
            "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None), "turn_count": len(set(numbers)),
            "first_role": turns[0][0], "last_role": turns[-1][0], "moves": found, **counts}


def _pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into pieces of up to ``size`` turns of one conversation."""
    place = TaskContext.get().partitionId() << 40
    held: list[tuple] = []
    current, opens, begun = None, False, False
    for batch in batches:
        done = []
        schema = pa.schema([("conversation", batch.schema[0].type), *PIECES])
        for conversation, *row in zip(*(column.to_pylist() for column in batch.columns)):
            other = begun and conversation != current
            if held and (other or len(held) == size):
                done.append(_piece(current, place, held, opens, other))
                place, held, opens = place + 1, [], False
            # A task can't see whether the conversation of its first turn began before.
            opens = opens or other
            current, begun = conversation, True
            held.append(tuple(row))
        yield pa.RecordBatch.from_pylist(done, schema)
    if held:
        yield pa.RecordBatch.from_pylist([_piece(current, place, held, opens, False)], schema)


def _joined(pieces: list[dict]) -> dict:
    """Join the pieces of one conversation, in order, along the cheapest way through their states."""
    out = {name: sum(p[name] for p in pieces) for name in COUNTS}
    out["illegal"] += sum(a["last_role"] + b["first_role"] not in LEGAL for a, b in zip(pieces, pieces[1:]))
    numbered = [p for p in pieces if p["turn_count"]]
    different = sum(p["turn_count"] for p in numbered) - sum(
        a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
    out["gaps"] = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - different if numbered else 0

    # For each state: cost so far, and the place of its edits among those of the other states. All
    # edits up to here treat the same turns, so none is the beginning of another.
    best, steps = {START: (0, 0)}, []
    for piece in pieces:
        ways: dict[int, tuple] = {}
        for move in piece["moves"]:
            if move["before"] in best:
                cost, rank = best[move["before"]]
                way = (cost + move["cost"], rank, move["edits"], move["before"])
                ways[move["after"]] = min(way, ways.get(move["after"], way))
        order = sorted(ways, key=lambda state: ways[state][1:3])
        best = {state: (ways[state][0], order.index(state)) for state in ways}
        steps.append(ways)
    closing = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: "", END: ""}
    last = steps[-1]
    state = min(last, key=lambda s: (last[s][0] + 2 * len(closing[s]), last[s][1], last[s][2] + closing[s]))
    out["cost"] = last[state][0] + 2 * len(closing[state])
    path, tail = [], closing[state]
    for piece, ways in zip(reversed(pieces), reversed(steps)):
        _, _, edits, before = ways[state]
        path.append({"place": piece["place"], "before": before, "edits": edits + tail})
        state, tail = before, ""
    out["path"] = path[::-1]
    out["audit"] = "".join(step["edits"] for step in out["path"])
    return out


def edited(turns: list[dict], before: int, edits: str) -> list[dict]:
    """Turns after the edits; ``before`` is the state that they follow."""
    out, rest, state = [], iter(turns), before
    for letter in edits:
        turn = {"text": ""} if letter == "I" else next(rest)
        if letter == "D":
            continue
        state = kept_state(state, turn["role"][:1]) if letter == "K" else DUE[state]
        out.append(turn if letter == "K" else {"role": ROLES[state], "text": turn["text"]})
    return out


def repair(turns: DataFrame, key: str = "conv_id", piece: int = PIECE) -> tuple[DataFrame, DataFrame]:
    """Two tables. The first has one row per conversation: its key, ``gaps`` (numbers missing between
    the first and the last turn), how many turns are ``blank``, a ``duplicate`` (role and text seen
    before) or else ``truncated``, ``illegal`` (neighbours whose roles can't follow each other), and
    ``cost`` and ``audit``, the letters of the repair. The second holds the repaired conversations in
    parts: the key, ``place``, which orders them, and ``turns``, a list of roles and texts."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.col(key).alias("conversation"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.struct(F.left(text, F.lit(64)), F.xxhash64(text)).alias("tie"))
    again = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn")) > 1
    order = ["conversation", "turn", "role", "tie", "seen"]
    dealt = (rows.withColumn("seen", again).repartitionByRange(*order).sortWithinPartitions(*order)
             .select("conversation", "turn", "role", "text", "seen"))

    said = "array<struct<role:string,text:string>>"
    counts = ", ".join(f"{name} long" for name in COUNTS)
    pieces = stored(dealt.mapInArrow(lambda batches: _pieces(batches, piece), f"""
        conversation {turns.schema[key].dataType.simpleString()}, place long, turns {said}, first_turn long, last_turn long,
        turn_count long, first_role string, last_role string,
        moves array<struct<before:int,after:int,cost:long,edits:string>>, {counts}"""))

    @F.arrow_udf(f"gaps long, {counts}, cost long, audit string, path array<struct<place:long,before:int,edits:string>>")
    def joined(lists: pa.Array) -> pa.Array:
        return pa.array([_joined(found) for found in lists.to_pylist()], WHOLE)

    @F.arrow_udf(said)
    def after(lists: pa.Array, before: pa.Array, edits: pa.Array) -> pa.Array:
        return pa.array([edited(*x) for x in zip(lists.to_pylist(), before.to_pylist(), edits.to_pylist())], TURNS)

    small = [c for c in pieces.columns if c not in ("conversation", "place", "turns")]
    whole = stored(pieces.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("place", *small))).alias("pieces"))
                   .select(F.col("conversation").alias(key), joined.asNondeterministic()("pieces").alias("r")).select(key, "r.*"))
    steps = whole.select(F.explode("path").alias("s")).select("s.*")
    repaired = pieces.select(F.col("conversation").alias(key), "place", "turns").join(steps, "place").select(
        key, "place", after("turns", "before", "edits").alias("turns"))
    return whole.drop("path"), repaired

