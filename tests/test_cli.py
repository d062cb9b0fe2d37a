"""The command-line entry runs a job over a folder and reports or writes its result."""

from __future__ import annotations

import os

import pytest

from barlake import queries as q
from barlake.__main__ import jobs, main
from barlake.session import new_table_name, new_work_dir, shared_dir
from barlake.sources.files import temporary_work


def test_every_folder_job_is_offered():
    offered = jobs()
    assert {"daily_ohlcv", "load_bars", "incremental_load", "request_plan"} <= set(offered)
    assert "working_table" not in offered and "incremental_stream" not in offered


def test_cli_prints_the_row_count(spark, small, capsys):
    main(["daily_ohlcv", small])
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) == spark.read.parquet(
        f"{small}/intraday_prices.parquet").selectExpr("count(distinct ticker, cast(timestamp as date))").first()[0]


def test_cli_writes_parquet(spark, small, tmp_path):
    out = str(tmp_path / "daily")
    main(["daily_ohlcv", small, "--out", out])
    assert spark.read.parquet(out).columns == ["ticker", "day", "open", "close", "max", "min", "volume"]


def held(spark):
    """Everything under the shared folder, and all tables and databases of the catalog."""
    tables = {t.name for t in spark.catalog.listTables() if not t.isTemporary}
    return set(os.listdir(shared_dir(spark))), tables, {d.name for d in spark.catalog.listDatabases()}


def test_finished_jobs_leave_only_their_output(spark, small, tmp_path):
    before, out = held(spark), str(tmp_path / "appended")
    main(["load_bars", small, "--out", out])
    assert held(spark) == before
    assert spark.read.parquet(out).count() > 0
    with temporary_work(spark):
        assert q.lasting_bar_store(spark, small).count() > 0
        assert held(spark) != before
    assert held(spark) == before


def test_work_goes_after_a_failure_and_earlier_work_stays(spark):
    earlier = new_work_dir(spark, "earlier")
    spark.range(3).write.parquet(earlier)
    with pytest.raises(ZeroDivisionError), temporary_work(spark):
        name, inner = new_table_name("inner"), new_work_dir(spark, "inner")
        spark.range(2).write.option("path", inner).saveAsTable(name)
        new_work_dir(spark, "never-written")
        1 / 0
    assert spark.read.parquet(earlier).count() == 3
    assert not os.path.exists(inner) and not spark.catalog.tableExists(name)
