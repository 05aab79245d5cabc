"""Jobs that write give the same tables when they run again."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pathwright.plans import clickstream, commerce
from pathwright.sources import csv, lake, warehouse
from tests.test_virtual_and_journeys import HIT_SCHEMA, RULE_SCHEMA, hit

D = dt.date(2026, 3, 1)


def same(a, b):
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


def test_rows_without_a_day_survive_deletes_and_replacements(spark, tmp_dir):
    rows = spark.createDataFrame([(1, D), (2, None), (3, D + dt.timedelta(1))], "x int, datepartition date")
    lake.append_partitioned(rows, tmp_dir + "/t")
    lake.replace_since(spark, rows.where("x = 3").withColumn("x", F.lit(4)), tmp_dir + "/t", "2026-03-02")
    assert {r.x for r in lake.read_lake(spark, tmp_dir + "/t").collect()} == {1, 2, 4}
    assert lake.delete_since(spark, tmp_dir + "/t", "2026-03-01") == ["2026-03-01", "2026-03-02"]
    assert {r.x for r in lake.read_lake(spark, tmp_dir + "/t").collect()} == {2}


def test_quarantine_without_bad_rows_and_again(spark, tmp_dir):
    good = spark.createDataFrame([hit(i, "product", "add", "t1") for i in range(5)], HIT_SCHEMA)
    bad = spark.createDataFrame([hit(9, "product", "add", None)], HIT_SCHEMA)
    clean, apart = tmp_dir + "/clean", tmp_dir + "/bad"
    for rows, counts in ((good, (5, 0)), (good.unionByName(bad), (5, 1)), (good.unionByName(bad), (5, 1)), (good, (5, 0))):
        assert clickstream.quarantine_job(rows, clean, apart) == counts
        assert (lake.read_lake(spark, clean).count(), lake.read_lake(spark, apart).count()) == counts


def test_clean_lines_are_published_once_with_one_shuffle(spark, data_dir, tmp_dir):
    feed = f"{data_dir}/sf0.001"
    once = commerce.publish_clean_lines(spark, feed, tmp_dir + "/lines").count()
    assert commerce.publish_clean_lines(spark, feed, tmp_dir + "/lines").count() == once > 0
    plan = commerce.order_lines_dedup(spark, feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def levels_of(journey):
    """Expected views and sessions of stored journey rows, in plain Python."""
    views = defaultdict(list)
    for r in journey.collect():
        views[r.session_final_id, r.unique_view_id, r.is_virtual].append(r)
    found, sessions = {}, {}
    for (session, *view), rows in views.items():
        last = max(rows, key=lambda r: (r.event_ts, r.hit_seq, r.hit_id, r.datepartition, r.is_virtual, r.page_type or ""))
        counts = (0, 1, 0, 0, 0) if view[1] else (1, 0, len({r.hit_id for r in rows}), sum(r.is_back for r in rows), sum(r.is_background for r in rows))
        times = min(r.event_ts for r in rows), max(r.event_ts for r in rows)
        found[session, *view] = (last.page_type, last.next_view_page, *times, *counts)
        first, end, *sums = sessions.get(session, (*times, 0, 0, 0, 0, 0))
        sessions[session] = (min(first, times[0]), max(end, times[1]), *(a + b for a, b in zip(sums, counts)))
    return found, sessions


def test_typed_csv_sets_bad_records_aside(spark, tmp_dir):
    schema = "n int, at timestamp, day date, text string"
    rows = [("1", "2026-03-01 10:00:00.5", "2026-03-01", ' a "b"\n,'), ("x", None, None, "n"), (None, "noon", None, "t"), (None,) * 3 + ("ok",)]
    csv.write_text_csv(spark.createDataFrame(rows, "n string, at string, day string, text string"), tmp_dir + "/csv")
    good, bad = csv.typed(csv.read_text_csv(spark, tmp_dir + "/csv"), spark.createDataFrame([], schema).schema)
    assert {(r.n, r.day, r.text) for r in good.collect()} == {(1, D, ' a "b"\n,'), (None, None, "ok")}
    assert good.where("at = timestamp'2026-03-01 10:00:00.5+00:00'").count() == 1
    assert {(r.text, r.reason) for r in bad.collect()} == {("n", "n is no int"), ("t", "at is no timestamp")}


def test_row_ids_and_audit_times(spark, data_dir):
    feed = f"{data_dir}/sf0.001"
    ids, hits = clickstream.add_row_ids(spark, feed), clickstream.hits(spark, feed)
    assert ids.select("row_id").distinct().count() == ids.where("row_id is not null").count() == hits.count()
    assert same(hits, ids)
    before = dt.datetime.now()
    stamped = commerce.add_audit_time(spark, feed)
    times = [r[0] for r in stamped.select("update_time").distinct().collect()]
    assert len(times) == 1 and before <= times[0] <= dt.datetime.now()
    assert stamped.columns[-1] == "update_time" and same(commerce.lines(spark, feed), stamped)


def test_tables_by_connector_format(spark, tmp_dir):
    rows = spark.createDataFrame([(1, D)], "x int, datepartition date")
    warehouse.write_table(rows, tmp_dir + "/orc", format="orc", compression="zlib")
    assert same(rows, warehouse.read_table(spark, tmp_dir + "/orc", format="orc", mergeSchema="true"))


def test_only_a_missing_table_falls_back_to_csv(spark, tmp_dir):
    csv.write_text_csv(spark.createDataFrame([("a",)], "x string"), tmp_dir + "/csv")
    assert warehouse.read_with_fallback(spark, "no_such_table", tmp_dir + "/csv")[1] == "csv"
    spark.range(1).createOrReplaceTempView("numbers")
    with pytest.raises(AnalysisException):
        warehouse.read_with_fallback(spark, "numbers.id.x.y", tmp_dir + "/csv")
