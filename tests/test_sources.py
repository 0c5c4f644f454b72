"""Sources and sinks: JDBC range reads, checked log loads, SQL statements, table writes."""

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from showpulse import schemas
from showpulse.plans import popularity
from showpulse.sources import log_files, sql
from tests.conftest import assert_same_rows, data_dir

T = dt.datetime
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _log(spark):
    # Made-up plays; the address is a private placeholder.
    rows = [(i, f"d{i % 3}", None if i % 4 == 0 else f"s{i}", i * 10, 100 + i % 2, 1000, T(2024, 1, 1 + i % 7),
             None if i % 5 == 0 else "10.0.0.1", i % 3 or None, T(2024, 1, 8)) for i in range(1, 40)]
    rows += [rows[0], rows[0]]  # repeated rows stay repeated
    return spark.createDataFrame(rows, schemas.PLAY_LOG)


def test_load_rejects_files_with_other_columns_or_types(spark):
    folder = tempfile.mkdtemp(prefix="raw-log-")
    good, bad = f"{folder}/good", f"{folder}/bad"
    _log(spark).write.parquet(good)
    _log(spark).withColumn("dma_id", F.col("dma_id").cast("string")).write.parquet(bad)
    report = log_files.load_log_files(spark, [good, bad], f"{folder}/table")
    assert report.accepted and report.rejected
    assert all("dma_id" in why for why in report.rejected.values())
    table = spark.read.parquet(f"{folder}/table")
    assert table.count() == _log(spark).count()
    assert "play_date" in table.columns


def test_sql_statement_binds_parameters(spark):
    tables = data_dir("sf0.01")
    params = {"start": "2024-01-15 00:00:00", "end": "2024-01-21 23:59:59", "market": 0, "k": 5}
    got = sql.sql_query(spark, tables, params=params)
    want = popularity.curated_popularity(spark, tables, params["start"], params["end"], None, 5)
    assert_same_rows(got.collect(), want.collect())


def test_table_commands_insert_update_delete(spark):
    log = _log(spark)
    extra = log.limit(2).withColumn("event_id", F.col("event_id") + 1000)
    commands = [sql.Insert(extra),
                sql.Update(where=F.col("dma_id").isNull(), set={"dma_id": F.lit(0)}),
                sql.Delete(where=F.col("session_id").isNull())]
    out = tempfile.mkdtemp(prefix="table-") + "/t"
    assert sql.write_commands(spark, log, commands, out) is None
    got = spark.read.parquet(out)
    rows = log.collect() + extra.collect()
    want = [r for r in rows if r.session_id is not None]
    assert got.count() == len(want)
    assert got.where(F.col("dma_id").isNull()).count() == 0


def test_positional_parameters(spark):
    got = sql.run_statement(spark, "SELECT ? + 1 AS a, ? AS b", [41, "x"]).first()
    assert (got.a, got.b) == (42, "x")


def test_statements_see_every_input_table(spark, tmp_path):
    tables = data_dir("sf0.01")
    assert set(sql.register_inputs(spark, tables)) >= {"play_log", "job_runs", "cache_entries"}
    runs = sql.run_statement(spark, "SELECT count(*) AS n FROM job_runs WHERE item_count > :k", {"k": 5}).first()
    assert runs.n == spark.read.parquet(f"{tables}/job_runs.parquet").where("item_count > 5").count()
    assert sql.register_inputs(spark, str(tmp_path), ["play_log"]) == []
