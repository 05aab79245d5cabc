import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from pathwright.sources import lake, warehouse
from pathwright.sources.csv import read_text_csv, write_text_csv

SCHEMA = "id int, datepartition date"


def d(n):
    return dt.date(2022, 1, n)


def ids(df):
    return sorted((r.id, r.datepartition.day) for r in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "lake")
    lake.append_partitioned(spark.createDataFrame([(1, d(1)), (2, d(2)), (3, d(3))], SCHEMA), path)
    return path


def read(spark, path):
    return lake.read_lake(spark, path, spark.createDataFrame([], SCHEMA).schema)


def test_delete_since(spark, table, tmp_path):
    assert lake.delete_since(spark, table, "2022-01-02") == ["2022-01-02", "2022-01-03"]
    assert ids(read(spark, table)) == [(1, 1)]
    missing = str(tmp_path / "nothing")
    assert lake.delete_since(spark, missing, "2022-01-02") == []
    assert not (tmp_path / "nothing").exists()


def test_replace_since_is_idempotent_and_drops_stale_days(spark, table):
    batch = spark.createDataFrame([(9, d(2))], SCHEMA)
    for _ in range(2):
        lake.replace_since(spark, batch, table, "2022-01-02")
        assert ids(read(spark, table)) == [(1, 1), (9, 2)]


def test_replace_since_empty_batches(spark, table):
    lake.replace_since(spark, spark.createDataFrame([], SCHEMA), table, "2022-01-02")
    assert ids(read(spark, table)) == [(1, 1)]
    lake.replace_since(spark, spark.createDataFrame([], SCHEMA), table, "2022-01-01")
    assert ids(read(spark, table)) == []


@pytest.mark.parametrize("bad_rows", [[(9, d(1))], [(9, None)]])
def test_replace_since_rejects_rows_before_start(spark, table, bad_rows):
    with pytest.raises(Exception):
        lake.replace_since(spark, spark.createDataFrame(bad_rows + [(8, d(3))], SCHEMA), table, "2022-01-02")
    assert ids(read(spark, table)) == [(1, 1), (2, 2), (3, 3)]


def test_replace_since_failing_transform_leaves_table(spark, table):
    boom = spark.createDataFrame([(9, d(2))], SCHEMA).withColumn(
        "id", F.when(F.col("id") == 9, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).cast("int"))
    with pytest.raises(Exception):
        lake.replace_since(spark, boom, table, "2022-01-02")
    assert ids(read(spark, table)) == [(1, 1), (2, 2), (3, 3)]


def test_replace_since_missing_table_becomes_batch(spark, tmp_path):
    path = str(tmp_path / "new")
    lake.replace_since(spark, spark.createDataFrame([(9, d(2))], SCHEMA), path, "2022-01-02")
    assert ids(read(spark, path)) == [(9, 2)]


def test_replace_since_rejects_bad_start(spark, table):
    for bad in ("", "2022/01/02", None):
        with pytest.raises(ValueError):
            lake.replace_since(spark, spark.createDataFrame([], SCHEMA), table, bad)


def test_scan_since_prunes_partitions(spark, table):
    df = lake.scan_since(spark, table, "2022-01-02")
    assert ids(df) == [(2, 2), (3, 3)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(datepartition" in plan


def test_schema_evolution(spark, table):
    lake.append_evolving(spark, spark.createDataFrame([(4, d(4), "x")], SCHEMA + ", extra string"), table)
    rows = {r.id: r.extra for r in lake.read_lake(spark, table).collect()}
    assert rows == {1: None, 2: None, 3: None, 4: "x"}
    with pytest.raises(TypeError):
        lake.append_evolving(spark, spark.createDataFrame([("5", d(5))], "id string, datepartition date"), table)
    assert lake.read_lake(spark, table).count() == 4


@pytest.fixture
def wh(spark, tmp_path):
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / 'wh'}'")
    name = f"{db}.t"
    warehouse.write_table(spark.createDataFrame([(1, d(1)), (2, d(2)), (3, d(3))], SCHEMA), name)
    return name


def test_warehouse_overwrite_and_append(spark, wh):
    warehouse.write_table(spark.createDataFrame([(8, d(5))], SCHEMA), wh)
    assert ids(warehouse.read_table(spark, wh)) == [(8, 5)]
    warehouse.write_table(spark.createDataFrame([(9, d(6))], SCHEMA), wh, mode="append")
    assert ids(warehouse.read_table(spark, wh)) == [(8, 5), (9, 6)]


def test_warehouse_partition_drop(spark, wh):
    assert warehouse.drop_partitions(spark, wh, "2022-01-03", "2022-01-01") == []
    assert warehouse.drop_partitions(spark, wh, "2022-01-02", "2022-01-02") == ["2022-01-02"]
    assert ids(warehouse.read_table(spark, wh)) == [(1, 1), (3, 3)]
    assert warehouse.drop_partitions(spark, wh, "2022-01-02") == ["2022-01-03"]
    assert ids(warehouse.read_table(spark, wh)) == [(1, 1)]


def test_sync_from_lake_twice(spark, wh, tmp_path):
    lake_path = str(tmp_path / "src")
    lake.append_partitioned(spark.createDataFrame([(7, d(1)), (9, d(2))], SCHEMA), lake_path)
    for _ in range(2):
        warehouse.sync_from_lake(spark, lake_path, wh, "2022-01-02")
        assert ids(warehouse.read_table(spark, wh)) == [(1, 1), (9, 2)]


def test_fallback_only_when_table_is_unknown(spark, tmp_path):
    csv_path = str(tmp_path / "m.csv")
    write_text_csv(spark.createDataFrame([("a", None, True)], "k string, g string, f boolean"), csv_path)
    df, source = warehouse.read_text_with_fallback(spark, "no_such_db.no_such_table", csv_path)
    assert source == "csv" and [tuple(r) for r in df.collect()] == [("a", None, "true")]


def test_csv_reads_text_and_rejects_reordered_headers(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("a,b,datepartition\n1,,2022-01-02\n")
    rows = read_text_csv(spark, str(good)).collect()
    assert [tuple(r) for r in rows] == [("1", None, "2022-01-02")]
    odd = tmp_path / "odd.csv"
    odd.write_text("b,a,datepartition\n2,3,2022-01-03\n")
    with pytest.raises(Exception):
        read_text_csv(spark, [str(good), str(odd)]).collect()


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up values with separators, quotes, tabs, line breaks and padding.
    values = [("a,b", 'say "hi"', "\tx\n y ", ""), (None, " lead", "trail ", "z")]
    df = spark.createDataFrame(values, "a string, b string, c string, d string")
    path = str(tmp_path / "rt")
    write_text_csv(df, path)
    # An empty string cannot be told from NULL once NULL is written as an empty field.
    want = [tuple(None if v == "" else v for v in row) for row in values]
    assert sorted(map(tuple, read_text_csv(spark, path).collect()), key=str) == sorted(want, key=str)


def test_table_schema_is_kept_beside_the_data(spark, table, tmp_path):
    assert (tmp_path / "lake" / lake.SCHEMA_FILE).exists()
    lake.append_evolving(spark, spark.createDataFrame([(4, d(4), "x")], SCHEMA + ", extra string"), table)
    assert lake.table_schema(spark, table).fieldNames() == ["id", "extra", "datepartition"]
    lake.delete_since(spark, table, "2022-01-01")
    emptied = lake.read_lake(spark, table)
    assert emptied.count() == 0 and sorted(emptied.columns) == ["datepartition", "extra", "id"]


def test_writes_leave_no_shuffle_files(spark, tmp_path):
    """Many loads in a row need the disk of one."""
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = manager.getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    rows = spark.createDataFrame([(k, d(1 + k % 3)) for k in range(50)], SCHEMA)
    before = shuffles()
    lake.append_partitioned(rows, f"{tmp_path}/t")
    lake.replace_since(spark, rows.where(F.col("datepartition") >= F.lit(d(2))), f"{tmp_path}/t", "2022-01-02")
    assert shuffles() <= before
