"""Plan shape: work stays in the JVM, filters reach the scan, deals are totalled before joins."""

import os
import re

import pytest

from pathwright.plans import clickstream, commerce, sales

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("fn", [
    clickstream.journey_transform, clickstream.page_transition_counts, clickstream.session_summary,
    clickstream.interaction_flags_by_day, sales.sales_by_person, sales.top_customers_by_rep,
    commerce.paid_gmv_by_day_country, commerce.gmv_by_brand
    ])
def test_no_python_in_plans(spark, sf, fn):
    p = plan(fn(spark, sf))
    assert not any(node in p for node in PYTHON_NODES)


def test_date_filter_reaches_the_scan(spark, sf):
    p = plan(commerce.filter_since(spark, sf, "2026-03-15"))
    assert "PushedFilters: [IsNotNull(datepartition), GreaterThanOrEqual(datepartition,2026-03-15)]" in p


def test_narrow_reports_read_only_needed_columns(spark, sf):
    p = plan(clickstream.interaction_flags_by_day(spark, sf))
    assert "page_url" not in p


def test_sales_report_totals_deals_before_the_join(spark, sf):
    p = sales.sales_by_person(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    join_at = p.index("Join LeftOuter")
    assert "Aggregate [person_id" in p[join_at:]


def test_top_customers_limits_before_the_shuffle(spark, sf):
    p = plan(sales.top_customers_by_rep(spark, sf))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize("fn", [clickstream.window_lead_page, clickstream.next_view_page,
                                clickstream.journey_transform, clickstream.page_transition_counts,
                                clickstream.transform_chain])
def test_no_window_over_whole_sessions(spark, sf, fn):
    """Hit-level windows are cut by time chunk, so a hot session never lands in one task. A window
    keyed by whole sessions or views reads rows of which each chunk has one."""
    nodes = [line.lstrip(" :+-") for line in plan(fn(spark, sf)).splitlines()]
    keys = lambda node: re.search(r"\], \[([^\]]*)\], \[", node)[1]
    windows = [k for k, node in enumerate(nodes) if node.startswith("Window [")]
    assert windows
    for k in windows:
        if "_chunk" in keys(nodes[k]):
            continue
        below = next(i for i in range(k + 1, len(nodes)) if not nodes[i].startswith(("Sort [", "Exchange", "Project")))
        if re.match(r"Filter \(_we\d+#\d+ = 1\)", nodes[below]):  # the first row of each group of the next window
            assert nodes[below + 1].startswith("Window [row_number()") and "_chunk" in keys(nodes[below + 1])
        else:
            assert re.match(r"\w*Aggregate\(keys?=\[[^\]]*_chunk#", nodes[below])


def test_hot_session_is_split_across_window_partitions(spark, data_dir):
    """The largest session in the sample is cut into many small window partitions."""
    from pyspark.sql import functions as F

    from pathwright.operators import sessions
    hits = clickstream.hits(spark, os.path.join(data_dir, "sf0.01"))
    top = hits.groupBy("session_final_id").count().orderBy(F.desc("count")).first()
    per_chunk = (hits.where(F.col("session_final_id") == top["session_final_id"])
                 .groupBy(sessions._chunk_of("event_ts", sessions.DEFAULT_CHUNK_SECONDS)).count())
    assert per_chunk.agg(F.max("count")).first()[0] <= 0.01 * top["count"]
