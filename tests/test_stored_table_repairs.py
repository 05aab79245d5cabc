"""Drift repair, row erasure and feed loads between stores, against plain Python on small tables."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

from pathwright.plans import feed_load, privacy
from pathwright.sources import drift, erasure, files, lake, staging, warehouse

SCHEMA = "id long, user_id string, note string, datepartition date"
day = lambda n: dt.date(2026, 3, n)


def rows_of(df):
    return Counter(map(tuple, df.select("id", "user_id", "note", "datepartition").collect()))


def day_files(path):
    """Names and times of the data files of each partition."""
    return {os.path.basename(d): sorted((f, os.stat(os.path.join(d, f)).st_mtime_ns) for f in names)
            for d, _, names in os.walk(path) if "=" in os.path.basename(d)}


# -- drift -------------------------------------------------------------------------------------------

def test_only_days_that_drifted_are_repaired(spark, tmp_dir):
    kept = [(1, "a", None, day(1)), (1, "a", None, day(1)), (2, None, "a", day(1))]
    ours = kept + [(3, "x", "y", day(2)), (4, None, "z", day(3)), (5, "q", "q", day(4)), (5, "q", "q", day(4)), (6, "n", "n", None)]
    # The copy: a NULL moved to the next column, a repeat too many, a day missing and one too many.
    theirs = kept + [(3, "x", "y", day(2))] * 3 + [(4, "z", None, day(3)), (7, "s", "s", day(9)), (6, "n", "N", None)]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS drift LOCATION '{tmp_dir}/drift'")
    warehouse.write_table(spark.createDataFrame(theirs, SCHEMA), "drift.t")
    rows, before = spark.createDataFrame(ours, SCHEMA), day_files(tmp_dir)
    report = {tuple(r) for r in drift.repair(rows, "drift.t").collect()}
    assert report == {(day(2), 1, 3, 0, 2), (day(3), 1, 1, 1, 1), (day(4), 2, 0, 2, 0), (day(9), 0, 1, 0, 1), (None, 1, 1, 1, 1)}
    assert rows_of(spark.read.table("drift.t")) == Counter(ours)
    assert day_files(tmp_dir)["datepartition=2026-03-01"] == before["datepartition=2026-03-01"]
    assert drift.repair(rows, "drift.t").isEmpty()
    assert drift.repair(rows.where("user_id = 'none'"), "drift.t").count() == 5 and spark.read.table("drift.t").isEmpty()


# -- erasure -----------------------------------------------------------------------------------------

@pytest.fixture
def table(spark, tmp_dir):
    rows = [(k, f"u{k % 5}" if k % 7 else None, "x", day(1 + k % 4)) for k in range(40)] + [(99, "only", "x", day(8)), (98, "u9", "x", day(9)),
                                                                                           (97, "u1", "x", None), (98, "u9", "x", day(9))]
    path = f"{tmp_dir}/table"
    lake.append_partitioned(spark.createDataFrame(rows, SCHEMA), path)
    return path, rows


def expected(rows, users):
    gone, left = (Counter(r[3] for r in rows if (r[1] in users) == hit) for hit in (True, False))
    return {(d, n, left[d]) for d, n in gone.items()}


def test_erasure_rewrites_only_days_with_such_rows(spark, table):
    path, rows = table
    before, users = day_files(path), {"u1", "only", "nobody"}
    wanted = spark.createDataFrame([("u1",), ("u1",), ("only",), ("nobody",), (None,)], "user_id string")
    report = privacy.erase_visitors(spark, {"t": (path, "datepartition")}, wanted)
    assert {tuple(r)[1:] for r in report.collect()} == expected(rows, users)
    assert rows_of(lake.read_lake(spark, path)) == Counter(r for r in rows if r[1] not in users)
    after = day_files(path)
    assert after["datepartition=2026-03-09"] == before["datepartition=2026-03-09"] and "datepartition=2026-03-08" not in after
    assert privacy.erase_visitors(spark, {"t": (path, "datepartition")}, wanted).isEmpty()
    assert not files.exists(spark, f"{path}/{staging.STAGING}")


def test_erasure_moves_no_stored_rows(spark, table, monkeypatch):
    """Stored rows lie together by day already, and a few visitors can be sent to where they are."""
    path, rows = table
    replaced, replace = [], staging.replace
    monkeypatch.setattr(staging, "replace", lambda kept, *args, **kwargs: replaced.append((kept, kwargs)) or replace(kept, *args, **kwargs))
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda *args: pytest.fail("rows are shuffled by day"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        erasure.erase(spark, path, spark.createDataFrame([("u1",)], "user_id string"), "user_id")
        plan = replaced[0][0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert rows_of(lake.read_lake(spark, path)) == Counter(r for r in rows if r[1] != "u1")


@pytest.mark.parametrize("stop", ["before the plan", "before publishing", "while publishing"])
def test_a_stopped_erasure_is_completed(spark, table, monkeypatch, stop):
    path, rows = table
    wanted = spark.createDataFrame([("u1",), ("only",)], "user_id string")

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if stop == "before the plan":
            patch.setattr(files, "write_text", stopped)
        elif stop == "before publishing":
            patch.setattr(lake, "cluster_by_day", stopped)
        else:
            patch.setattr(files, "delete_folder", stopped)
        with pytest.raises(KeyboardInterrupt):
            erasure.erase(spark, path, wanted, "user_id")
    if stop == "while publishing":  # a day that was taken away and not yet put back
        os.rename(f"{path}/datepartition=2026-03-02", f"{path}/.gone")
    found = erasure.erase(spark, path, wanted, "user_id")
    assert {(d and dt.date.fromisoformat(d), n, left) for d, n, left in found} == expected(rows, {"u1", "only"})
    assert rows_of(lake.read_lake(spark, path)) == Counter(r for r in rows if r[1] not in ("u1", "only"))


# -- feeds between stores ----------------------------------------------------------------------------

class LinesFormat(DataSource):
    """A small format for these tests: JSON lines in a folder that an option names."""

    @classmethod
    def name(cls):
        return "test_lines"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return LinesReader(self.options)

    def writer(self, schema, overwrite):
        return LinesWriter(self.options, overwrite)


class LinesReader(DataSourceReader):
    def __init__(self, options):
        self.folder = os.path.join(options["root"], options["path"])

    def partitions(self):
        return [InputPartition(name) for name in sorted(os.listdir(self.folder))]

    def read(self, partition):
        with open(os.path.join(self.folder, partition.value)) as lines:
            for line in lines:
                number, user, note, date = json.loads(line)
                yield number, user, note, date and dt.date.fromisoformat(date)


class LinesWriter(DataSourceWriter):
    def __init__(self, options, overwrite):
        self.folder, self.overwrite = os.path.join(options["root"], options["path"]), overwrite

    def write(self, rows):
        import uuid
        os.makedirs(self.folder, exist_ok=True)
        name = f"{uuid.uuid4().hex}.json"
        with open(os.path.join(self.folder, name), "w") as out:
            out.writelines(json.dumps([r[0], r[1], r[2], r[3] and r[3].isoformat()]) + "\n" for r in rows)
        message = WriterCommitMessage()
        message.name = name
        return message

    def commit(self, messages):
        new = {m.name for m in messages if m}
        for name in os.listdir(self.folder):
            if self.overwrite and name not in new:
                os.remove(os.path.join(self.folder, name))


def test_feed_moves_between_formats_with_options_as_given(spark, tmp_dir):
    spark.dataSource.register(LinesFormat)
    rows = [(1, "", "a;b", day(1)), (2, None, "\\N ", day(1)), (3, " x ", 'say "hi"\nbye', day(2)), (3, " x ", 'say "hi"\nbye', day(2)), (4, "N", "\\", None)]
    feed = spark.createDataFrame(rows, SCHEMA)
    lines = feed_load.Store("test_lines", "feed", {"root": tmp_dir}, partition_by=None)
    text = feed_load.Store("csv", f"{tmp_dir}/text", {"header": "true", "sep": ";", "nullValue": "\\N", "escape": '"', "multiLine": "true",
                                                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}, None)
    orc = feed_load.Store("orc", f"{tmp_dir}/orc")
    lines.write(feed)
    feed_load.load_feed(spark, lines, text, feed.schema)
    feed_load.load_feed(spark, text, orc, feed.schema)
    assert rows_of(orc.read(spark, feed.schema)) == Counter(rows)
    feed_load.load_feed(spark, orc, lines, feed.schema, mode="append")
    assert rows_of(lines.read(spark, feed.schema)) == Counter(rows * 2)
    feed_load.load_feed(spark, text, lines, feed.schema)
    assert rows_of(lines.read(spark, feed.schema)) == Counter(rows)

    for source, target in ((feed_load.Store("no_such_format", "x"), orc), (text, feed_load.Store("no_such_format", orc.location)),
                           (feed_load.Store("parquet", f"{tmp_dir}/missing"), orc)):
        with pytest.raises((PySparkException, Py4JJavaError)):
            feed_load.load_feed(spark, source, target, feed.schema)
        assert rows_of(orc.read(spark, feed.schema)) == Counter(rows)
    with pytest.raises(ValueError):
        orc.write(feed, mode="ignore")
    assert files.has_data_files(spark, orc.location) and feed.where(F.col("id") < 0).isEmpty()


# -- look-ups ----------------------------------------------------------------------------------------

def test_export_skips_other_visitors(spark, tmp_dir, monkeypatch):
    rows = [(k, f"u{k % 997:04}" if k % 11 else None, "x", day(1 + k % 3)) for k in range(30_000)]
    path, other = f"{tmp_dir}/sorted", f"{tmp_dir}/other"
    privacy.store_for_lookup(spark.createDataFrame(rows, SCHEMA), path)
    privacy.store_for_lookup(spark.createDataFrame([("u0005", 1.5, day(1)), ("u0006", 2.5, day(1))], "user_id string, price double, datepartition date"), other)
    asked = [f"u{k:04}" for k in (5, 700, 701)] + ["nobody"]
    wanted = spark.createDataFrame([(u,) for u in asked * 2 + [None]], "user_id string")
    found = privacy.rows_of_visitors(spark, path, wanted)
    expected_rows = Counter(r for r in rows if r[1] in asked)
    assert rows_of(found) == expected_rows
    physical = found._jdf.queryExecution().executedPlan()
    found._jdf.queryExecution().toRdd().count()
    assert physical.collectLeaves().apply(0).metrics().apply("numOutputRows").value() < 0.4 * len(rows)

    exported = privacy.export_visitors(spark, {"hits": path, "other": other}, wanted)
    assert Counter(r.table_name for r in exported.collect()) == {"hits": sum(expected_rows.values()), "other": 1}
    assert exported.where("table_name = 'other'").select("user_id", "price", "note").collect() == [("u0005", 1.5, None)]
    monkeypatch.setattr(privacy, "KEYS_IN_QUERY", 2)
    assert rows_of(privacy.rows_of_visitors(spark, path, wanted)) == expected_rows
    assert privacy.rows_of_visitors(spark, path, wanted.limit(0)).isEmpty()
