"""Session look-ups against a brute-force model, including copies, interleaved views, NULL
pages and sessions cut into many chunks."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from pathwright.operators import sessions

ORDER = ("ts", "seq", "hit_id", "dp")
SCHEMA = "session string, view string, ts timestamp, seq int, hit_id bigint, dp date, page string"
T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def fixture_rows():
    """The clickstream example: sessions s and t, order by seq (as seconds)."""
    base = [("s", "1", 1, "home"), ("s", "1", 2, "home"), ("s", "2", 3, "list"), ("s", "2", 4, "list"),
            ("s", "3", 5, "list"), ("s", "4", 6, None), ("s", "5", 7, "bag"),
            ("t", "1", 1, "A"), ("t", "2", 2, "B"), ("t", "1", 3, "A"), ("t", "3", 4, "C")]
    return [(s, v, T0 + dt.timedelta(seconds=q), q, hash((s, q)) % 10_000, dt.date(2026, 3, 1), p)
            for s, v, q, p in base]


def random_rows(seed, n=400):
    rng = random.Random(seed)
    rows = []
    hit = 0
    for s in range(6):
        views = [f"v{k}" for k in range(rng.randint(1, 6))]
        t = T0 + dt.timedelta(minutes=rng.randint(0, 30))
        for _ in range(rng.randint(1, n // 6)):
            hit += 1
            t += dt.timedelta(seconds=rng.choice([0, 0, 1, 5, 40, 200]))
            row = (f"s{s}", rng.choice(views), t, rng.randint(0, 3), hit,
                   dt.date(2026, 3, 1) + dt.timedelta(days=rng.randint(0, 1)),
                   rng.choice(["home", "list", "bag", None, "product"]))
            rows.append(row)
            if rng.random() < 0.15:
                rows.append(row)  # an exact copy, as retried hits produce
    rng.shuffle(rows)
    return rows


def model(rows):
    """Brute force: per row, (next page in session, next page after its view)."""
    by_session = defaultdict(list)
    for r in rows:
        by_session[r[0]].append(r)
    lead, after_view = [], []
    for s, rs in by_session.items():
        rs.sort(key=lambda r: (r[2], r[3], r[4], r[5]))
        nxt = [rs[i + 1][6] if i + 1 < len(rs) else "0" for i in range(len(rs))]
        last_pos = {}
        for i, r in enumerate(rs):
            last_pos[r[1]] = i
        for i, r in enumerate(rs):
            lead.append((r[4], r[6], nxt[i]))
            after_view.append((r[4], r[6], nxt[last_pos[r[1]]]))
    return Counter(lead), Counter(after_view)


def run(spark, rows, chunk_seconds, partitions=3):
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    lead = sessions.next_in_session(df, "session", ORDER, "page", "next", chunk_seconds=chunk_seconds)
    view = sessions.next_view_value(df, "session", "view", ORDER, "page", "next_view", chunk_seconds=chunk_seconds)
    return (Counter((r.hit_id, r.page, r.next) for r in lead.collect()),
            Counter((r.hit_id, r.page, r.next_view) for r in view.collect()))


def test_fixture_next_page_and_next_view_page(spark):
    rows = fixture_rows()
    lead, view = run(spark, rows, 60)
    by_seq = {(r[0], r[3]): r[4] for r in rows}
    want_lead = {("s", 1): "home", ("s", 2): "list", ("s", 3): "list", ("s", 4): "list", ("s", 5): None,
                 ("s", 6): "bag", ("s", 7): "0", ("t", 1): "B", ("t", 2): "A", ("t", 3): "C", ("t", 4): "0"}
    want_view = {("s", 1): "list", ("s", 2): "list", ("s", 3): "list", ("s", 4): "list", ("s", 5): None,
                 ("s", 6): "bag", ("s", 7): "0", ("t", 1): "C", ("t", 2): "A", ("t", 3): "C", ("t", 4): "0"}
    assert lead == Counter((by_seq[k], r[6], v) for k, v in want_lead.items()
                           for r in rows if (r[0], r[3]) == k)
    assert view == Counter((by_seq[k], r[6], v) for k, v in want_view.items()
                           for r in rows if (r[0], r[3]) == k)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk_seconds", [1, 30, 86_400])
def test_matches_brute_force_for_any_chunking(spark, seed, chunk_seconds):
    rows = random_rows(seed)
    want_lead, want_view = model(rows)
    got_lead, got_view = run(spark, rows, chunk_seconds, partitions=seed + 1)
    assert got_lead == want_lead
    assert got_view == want_view


def test_last_in_view_keeps_null(spark):
    rows = fixture_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    out = sessions.spread_last_in_group(df, ["session", "view"], ORDER, "page", "last")
    got = {(r.session, r.seq): r["last"] for r in out.collect()}
    assert got[("s", 5)] == "list" and got[("s", 1)] == "home" and got[("t", 1)] == "A"
    assert got[("s", 6)] is None and got[("t", 4)] == "C"
    # a view whose last row has no page spreads NULL over its earlier rows
    extra = spark.createDataFrame([("u", "1", rows[0][2], 1, 1, rows[0][5], "home"),
                                   ("u", "1", rows[1][2], 2, 2, rows[0][5], None)], SCHEMA)
    out = sessions.spread_last_in_group(extra, ["session", "view"], ORDER, "page", "last")
    assert [r["last"] for r in out.collect()] == [None, None]
