import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pathwright.operators import journeys, virtual

HIT_SCHEMA = ("hit_id bigint, session_final_id string, unique_view_id string, user_id string, "
              "event_ts timestamp, hit_seq int, page_type string, view_type string, view_subtype string, "
              "tracker_id string, exit_interaction string, page_url string, country string, platform string, "
              "datepartition date")
RULE_SCHEMA = ("rule_id int, view_type string, view_subtype string, alt_view_types array<string>, "
               "tracker_ids array<string>, page_label string")
T0 = dt.datetime(2026, 3, 1, 9, 0, tzinfo=dt.timezone.utc)
D = dt.date(2026, 3, 1)


def hit(i, vt, vst, tracker, view="v1", page="product", session="s", exit_=None):
    return (i, session, view, None, T0 + dt.timedelta(seconds=i), i, page, vt, vst, tracker, exit_,
            None, "DE", "web", D)


def test_rule_matching_example(spark):
    hits = spark.createDataFrame([
        hit(1, "product", "add", "t1"), hit(2, "quick_add", None, "t1"),
        hit(3, "product", "add", "t2"), hit(4, "product", "view", "t1")], HIT_SCHEMA)
    rules = spark.createDataFrame([(1, "product", "add", ["quick_add"], ["t1", "t1"], "bag")], RULE_SCHEMA)
    out = virtual.virtual_events(hits, rules).collect()
    assert sorted(r.hit_id for r in out) == [1, 2]
    assert {r.page_type for r in out} == {"bag"} and {r.unique_view_id for r in out} == {"v1#bag"}
    assert all(r.is_virtual and r.rule_id == 1 for r in out)


def test_one_pass_gives_real_and_virtual_views(spark):
    hits = spark.createDataFrame([hit(i, "product", "add", f"t{i % 3}") for i in range(30)], HIT_SCHEMA)
    rules = spark.createDataFrame([(1, "product", "add", None, ["t1"], "bag"),
                                   (2, "x", "y", [], ["t1", "t2"], "wl")], RULE_SCHEMA)
    a = Counter(tuple(r) for r in virtual.virtual_events(hits, rules).collect())
    assert sum(a.values()) == 10
    apart = virtual.union_real_virtual(hits, virtual.virtual_events(hits, rules, keep_rule_id=False))
    together = virtual.with_virtual_views(hits, rules)
    assert together.columns == apart.columns
    assert Counter(map(tuple, together.collect())) == Counter(map(tuple, apart.collect()))


def test_journey_plan_reads_hits_three_times_at_most_and_splits_hot_views(spark, tmp_path):
    """Hits of one view, which a join by view alone would send to one task."""
    spark.createDataFrame([hit(i, "product", "add", "t1") for i in range(50)], HIT_SCHEMA).write.parquet(f"{tmp_path}/hits")
    rules = spark.createDataFrame([(1, "product", "add", None, ["t1"], "bag")], RULE_SCHEMA)
    plan = journeys.journey_transform(spark.read.parquet(f"{tmp_path}/hits"), rules)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 3
    on_view = [line for line in plan.splitlines() if "Join" in line and "unique_view_id" in line]
    assert on_view and all("_chunk" in line for line in on_view)


def test_only_hits_and_exits_move_by_view_and_chunk(spark, tmp_path):
    """The rows of which the exits are made lie together by session and chunk before."""
    spark.createDataFrame([hit(i, "product", "add", "t1") for i in range(50)], HIT_SCHEMA).write.parquet(f"{tmp_path}/hits")
    rules = spark.createDataFrame([(1, "product", "add", None, ["t1"], "bag")], RULE_SCHEMA)
    plan = journeys.journey_transform(spark.read.parquet(f"{tmp_path}/hits"), rules)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "unique_view_id" in line and "_chunk" in line]
    assert len(moved) <= 2


def test_journey_transform_small_session(spark):
    rows = [hit(1, "Listing_Navigation", "listing refine", "t1", view="a", page="listing"),
            hit(2, "product", "add", "t1", view="b", page="product", exit_="Back"),
            hit(3, "x", None, "t9", view="c", page="home", exit_="background")]
    rows.append(rows[1])  # a retried hit, exact copy
    hits = spark.createDataFrame(rows, HIT_SCHEMA)
    rules = spark.createDataFrame([(7, "product", "add", None, ["t1"], "bag")], RULE_SCHEMA)
    out = journeys.journey_transform(hits, rules, chunk_seconds=1)
    got = {(r.hit_id, r.is_virtual): r for r in out.collect()}
    assert len(got) == out.count() == 4
    assert got[(1, False)].next_view_page == "product" and got[(1, False)].is_filter
    assert got[(1, False)].is_listing_page
    # session order: hit 2 real, hit 2 virtual (view b#bag), hit 3
    assert got[(2, False)].next_view_page == "bag" and got[(2, False)].is_back
    assert got[(2, True)].next_view_page == "home" and got[(2, True)].unique_view_id == "b#bag"
    assert got[(3, False)].next_view_page == "0" and got[(3, False)].is_background


def test_transform_chain_order_matters(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    def add(d):
        return d.withColumn("x", F.col("x") + 1)

    def dbl(d):
        return d.withColumn("x", F.col("x") * 2)

    assert [r.x for r in journeys.transform_chain(df, [add, dbl]).collect()] == [4, 6]
    assert [r.x for r in journeys.transform_chain(df, [dbl, add]).collect()] == [3, 5]
