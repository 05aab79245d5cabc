import os

from pathwright import cli
from pathwright.sources import lake


def test_incremental_load_and_sync_from_the_command_line(spark, data_dir, tmp_path, capsys):
    sf = os.path.join(data_dir, "sf0.001")
    dest = str(tmp_path / "journeys")
    args = ["--source", f"{sf}/page_views.parquet", "--rules", f"{sf}/virtual_page_rules.parquet"]
    assert cli.main(["incremental-load", *args, "--dest", dest, "--start", "2026-03-20"], spark) == 0
    table = lake.read_lake(spark, dest)
    assert table.count() > 0 and "update_time" in table.columns
    assert table.agg({"datepartition": "min"}).first()[0].isoformat() >= "2026-03-20"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cli_wh LOCATION '{tmp_path / 'wh'}'")
    assert cli.main(["sync", "--lake", dest, "--table", "cli_wh.journeys", "--start", "2026-03-20"], spark) == 0
    assert spark.table("cli_wh.journeys").count() == table.count()
    assert "wrote" in capsys.readouterr().out


def test_preview_prints_rows_and_writes_nothing(spark, data_dir, tmp_path, capsys, monkeypatch):
    sf = os.path.join(data_dir, "sf0.001")
    monkeypatch.chdir(tmp_path)
    args = ["--source", f"{sf}/page_views.parquet", "--rules", f"{sf}/virtual_page_rules.parquet"]
    assert cli.main(["preview", *args, "--rows", "5"], spark) == 0
    out = capsys.readouterr().out
    assert "next_view_page" in out and "only showing top 5 rows" in out
    assert list(tmp_path.iterdir()) == []
