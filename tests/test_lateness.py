"""Changes by late hits against journeys that are built anew, in plain Python, for each landing day."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from pathwright.operators import lateness, virtual
from pathwright.operators.journeys import JOURNEY_ORDER, SESSION, VIEW
from pathwright.plans import clickstream

FIRST = dt.date(2026, 3, 1)


def next_pages(rows, day):
    """The page after each view, of rows landed by ``day``; a row is (session, view, order key)."""
    sessions = defaultdict(list)
    for session, view, key in rows:
        if key[3] <= day:
            sessions[session].append((tuple((v is not None, v) for v in key), view, key[5]))
    found = {}
    for session, hits in sessions.items():
        hits.sort(key=lambda hit: hit[0])
        for hit, after in zip(hits, [*hits[1:], (None, None, "0")]):
            found[session, hit[1]] = after[2]
    return found


def brute(rows):
    days = sorted({key[3] for _, _, key in rows})
    pages = {day: next_pages(rows, day) for day in days}
    out = []
    for day in days:
        dated = [(session, view) for session, view, key in rows if key[3] == day]
        changes = [later for before, later in zip(days, days[1:]) if before >= day
                   and any(pages[before][v] != pages[later][v] for v in dated)]
        out.append((day, len(dated), sum(pages[day][v] != pages[days[-1]][v] for v in dated),
                    (max(changes) - day).days if changes else 0))
    return out


def journey_keys(hits, rules):
    rows = virtual.with_virtual_views(hits, rules).select(SESSION, VIEW, *JOURNEY_ORDER).distinct().collect()
    return [(r[0], r[1], tuple(r[2:])) for r in rows]


@pytest.fixture
def many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_matches_a_journey_per_day(spark, data_dir, many_tasks):
    folder = os.path.join(data_dir, "sf0.001")
    got = sorted(map(tuple, clickstream.late_hit_impact(spark, folder).collect()))
    want = brute(journey_keys(clickstream.hits(spark, folder), clickstream.rules(spark, folder)))
    assert got == want and sum(row[2] for row in want) > 0


def test_long_sessions_with_very_late_hits(spark, data_dir, many_tasks):
    """Made-up hits: two sessions span all tasks, and hits land up to nine days late."""
    rng = random.Random(11)
    rows = []
    for k in range(600):
        at = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rng.randrange(600))
        late = rng.choice([0] * 6 + [1, 2, 5, 9])
        rows.append((rng.choice("ab") if k % 9 else f"short{k}", f"v{rng.randrange(80)}", at, k % 3, k, FIRST + dt.timedelta(days=late + at.hour // 3),
                     rng.choice(["home", "bag", None, "0"]), None, None, None))
    schema = (f"{SESSION} string, {VIEW} string, event_ts timestamp, hit_seq int, hit_id long, datepartition date, "
              "page_type string, view_type string, view_subtype string, tracker_id string")
    hits = spark.createDataFrame(rows + rows[:50], schema)
    rules = clickstream.rules(spark, os.path.join(data_dir, "sf0.001"))
    got = sorted(map(tuple, lateness.late_hit_impact(hits, rules).collect()))
    assert got == brute(journey_keys(hits, rules))
    assert lateness.late_hit_impact(hits.limit(0), rules).isEmpty()
