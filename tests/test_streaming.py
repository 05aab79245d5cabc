import datetime as dt
import random
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from pathwright.plans.commerce import paid_orders_gmv_of
from pathwright.streaming import gmv as gmv_stream

LINES = ("order_id string, created_time_utc timestamp, product_id string, user_id string, store_id string, "
         "country string, gmv double, payment_time_utc timestamp, datepartition date")
T0 = dt.datetime(2026, 3, 1, 8, 0, tzinfo=dt.timezone.utc)


def land(df, folder, days):
    for day in days:
        df.where(F.col("datepartition") == F.lit(day)).coalesce(1).write.parquet(f"{folder}/{day}")


def forget_last_commit(checkpoint):
    """Leave a stream's progress as after a crash between a batch's output and its commit."""
    commits = Path(checkpoint) / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


def test_paid_gmv_stream_survives_restart(spark, tmp_path):
    rng = random.Random(5)
    rows = [(f"O{i}", T0, "p", None, None, rng.choice(["DE", "de", None]), rng.choice([1.25, 2.5, None]),
             T0 if rng.random() < 0.6 else None, dt.date(2026, 3, 1 + i % 4)) for i in range(60)]
    rows += rows[:5]
    lines = spark.createDataFrame(rows, LINES)
    days = sorted({r[-1] for r in rows})
    root = str(tmp_path)
    for chunk in (days[:2], days[2:], []):
        land(lines, f"{root}/in", chunk)
        q = gmv_stream.paid_gmv_stream(spark, f"{root}/in/*", lines.schema, f"{root}/out", f"{root}/ckpt")
        q.processAllAvailable()
        q.stop()
        forget_last_commit(f"{root}/ckpt")
    got = Counter(tuple(r) for r in gmv_stream.read_result(spark, f"{root}/out").collect())
    want = Counter(tuple(r) for r in paid_orders_gmv_of(lines).collect())
    assert got == want


def made_up_hits(seed=3):
    """Hits of a few sessions over five landing days, with copies, late landings and a
    session spanning every day."""
    rng = random.Random(seed)
    rows, hit = [], 0
    for s in range(5):
        t = T0 + dt.timedelta(hours=s)
        for _ in range(40):
            hit += 1
            t += dt.timedelta(minutes=rng.choice([1, 7, 90, 600]))
            day = t.date() + dt.timedelta(days=rng.choice([0, 0, 0, 1]))
            row = (hit, f"s{s}", f"v{rng.randint(0, 4)}", None, t, hit, rng.choice(["home", "listing", "bag", None]),
                   rng.choice(["product", "quick_add", "x"]), rng.choice(["add", None]),
                   rng.choice(["trk-web", "trk-ios"]), rng.choice([None, "back"]), None, "DE", "web", day)
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)
    return rows
