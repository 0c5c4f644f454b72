"""Load raw playback-log files into a table partitioned by play date.

Every file is checked against the declared log schema before it is read:
files whose columns or types differ are rejected rather than cast, so a
producer that changes its format cannot silently change results.  Loaded
rows are written unchanged, with ``play_date`` added for partition pruning.
The table keeps a list of the files it was loaded from, so loading a file again
adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse import schemas
from showpulse.session import fresh_dir, parquet_exists
from showpulse.sources.tables import table_path


@dataclass
class LoadReport:
    table: str
    accepted: list[str] = field(default_factory=list)
    rejected: dict[str, str] = field(default_factory=dict)


def schema_problem(actual, expected=schemas.PLAY_LOG) -> str | None:
    """Why a file's schema differs from the declared one, or None when it matches."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    wrong = sorted(n for n in set(want) & set(have) if have[n] != want[n])
    parts = []
    if missing:
        parts.append(f"missing columns {missing}")
    if extra:
        parts.append(f"unexpected columns {extra}")
    if wrong:
        parts.append("wrong types " + ", ".join(f"{n}: {have[n].simpleString()}" for n in wrong))
    return "; ".join(parts) or None


def check_files(spark: SparkSession, paths: list[str]) -> tuple[list[str], dict[str, str]]:
    """Split input files into those matching the declared schema and rejected ones."""
    accepted, rejected = [], {}
    for path in paths:
        files = spark.read.parquet(path).inputFiles()
        for f in files:
            problem = schema_problem(spark.read.parquet(f).schema)
            if problem:
                rejected[f] = problem
            else:
                accepted.append(f)
    return accepted, rejected


def with_play_date(log: DataFrame) -> DataFrame:
    return log.select(*schemas.PLAY_LOG_COLUMNS, F.to_date("playback_start").alias("play_date"))


def load_log_files(spark: SparkSession, paths: list[str], table_dir: str) -> LoadReport:
    """Check log files and append their rows to a ``play_date``-partitioned table.

    Earlier rows stay, and files loaded before are passed over.  The caller
    must look at ``rejected``: the rows of those files are not in the table.
    """
    accepted, rejected = check_files(spark, paths)
    report = LoadReport(table=table_dir, accepted=accepted, rejected=rejected)
    loaded_files = f"{table_dir}/_loaded_files"  # readers of the table skip names with an underscore
    before = {r.file for r in spark.read.parquet(loaded_files).collect()} if parquet_exists(spark, loaded_files) else set()
    new = [f for f in accepted if f not in before]
    if new:
        log = spark.read.schema(schemas.PLAY_LOG).parquet(*new)
        with_play_date(log).write.mode("append").partitionBy("play_date").parquet(table_dir)
        spark.createDataFrame([(f,) for f in new], "file string").coalesce(1).write.mode("append").parquet(loaded_files)
    return report


def load_play_log(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the folder's play_log files into a day-partitioned table and return the table.

    Raises ``ValueError`` if a file does not have the declared schema.
    """
    out = table_dir or fresh_dir(spark, "play-log-by-day")
    report = load_log_files(spark, [table_path(tables_dir, "play_log")], out)
    if report.rejected:
        raise ValueError(f"play_log files without the declared schema: {report.rejected}")
    return spark.read.parquet(out).select(*schemas.PLAY_LOG_COLUMNS, "play_date")


# Reference SQL (DuckDB): every log row unchanged, with its play date.
LOAD_PLAY_LOG_SQL = "SELECT *, CAST(playback_start AS DATE) AS play_date FROM play_log"
