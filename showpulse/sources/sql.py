"""SQL over the input tables: parameterised reads and table write commands.

Reads bind their parameters as typed values (``:name`` markers) rather than
pasting text into the statement.  Writes apply INSERT, UPDATE and DELETE
commands to a Parquet table as a rewrite: Parquet tables cannot be updated in
place, so each command produces the table's next version, and only the final
version is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from showpulse import schemas
from showpulse.plans.popularity import CURATED_POPULARITY_SQL
from showpulse.session import fresh_dir
from showpulse.sources.tables import read_table

INPUT_TABLES = list(schemas.TABLES)

# The curated ranking as one parameterised statement.
CURATED_POPULARITY_STATEMENT = """
SELECT CAST(row_number() OVER (ORDER BY viewers DESC, show_id ASC NULLS LAST, show_title ASC NULLS LAST) AS INT)
         AS rank, *
FROM (
  SELECT s.show_title, s.show_id,
         count(DISTINCT l.device_id) AS viewers,
         count(DISTINCT l.session_id) AS sessions,
         CAST(round(CAST(sum(l.duration_s) AS DECIMAL(38, 0)) / 60, 1) AS DOUBLE) AS duration_minutes
  FROM play_log l JOIN show_content s ON l.content_id = s.content_id
  WHERE l.event_type_id = 1000
    AND l.playback_start BETWEEN CAST(:start AS TIMESTAMP_NTZ) AND CAST(:end AS TIMESTAMP_NTZ)
    AND (:market = 0 OR l.dma_id = :market)
    AND NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
  GROUP BY s.show_title, s.show_id
)
ORDER BY rank
LIMIT :k
"""


def register_inputs(spark: SparkSession, tables_dir: str, names: list[str] = INPUT_TABLES) -> list[str]:
    """Expose the folder's input tables as temporary views under their own names.

    Tables missing from the folder are skipped; the registered names are returned.
    """
    registered = []
    for name in names:
        try:
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        except AnalysisException:
            continue
        registered.append(name)
    return registered


def run_statement(spark: SparkSession, statement: str, params: dict | list | None = None) -> DataFrame:
    """Run a read statement with parameters bound as typed values.

    A dict binds ``:name`` markers, a list binds ``?`` markers in order.
    """
    return spark.sql(statement, args=params if params is not None else {})


def sql_query(spark: SparkSession, tables_dir: str, statement: str = CURATED_POPULARITY_STATEMENT,
              params: dict | None = None) -> DataFrame:
    """Run a parameterised statement over the folder's input tables."""
    register_inputs(spark, tables_dir)
    bound = dict(params or {"start": "2024-01-08 00:00:00", "end": "2024-01-14 23:59:59", "market": 0, "k": 10})
    if "market" in bound and bound["market"] is None:
        bound["market"] = 0
    return run_statement(spark, statement, bound)


@dataclass
class Insert:
    rows: DataFrame


@dataclass
class Update:
    where: Column
    set: dict[str, Column]


@dataclass
class Delete:
    where: Column


def apply_commands(table: DataFrame, commands: list) -> DataFrame:
    """The table after applying the commands in order, as one lazy plan."""
    out = table
    for cmd in commands:
        if isinstance(cmd, Insert):
            out = out.unionByName(cmd.rows.select(*out.columns))
        elif isinstance(cmd, Update):
            hit = F.coalesce(cmd.where, F.lit(False))
            out = out.select(*[F.when(hit, cmd.set[c]).otherwise(F.col(c)).alias(c) if c in cmd.set else F.col(c)
                               for c in out.columns])
        elif isinstance(cmd, Delete):
            out = out.where(~F.coalesce(cmd.where, F.lit(False)))
        else:
            raise TypeError(f"unknown command {cmd!r}")
    return out


def write_commands(spark: SparkSession, source: DataFrame, commands: list, table_dir: str) -> None:
    """Apply the commands to ``source`` and write the result as a new table; returns nothing."""
    apply_commands(source, commands).write.mode("overwrite").parquet(table_dir)


def log_cleanup_commands() -> list:
    """Routine maintenance of the log: unknown market 0 becomes NULL, clock-reset
    plays (before 2000) lose their start time, and rows with neither device
    nor session are deleted."""
    return [
        Update(where=F.col("dma_id") == 0, set={"dma_id": F.lit(None).cast("int")}),
        Update(where=F.col("playback_start") < F.lit("2000-01-01").cast("timestamp_ntz"),
               set={"playback_start": F.lit(None).cast("timestamp_ntz")}),
        Delete(where=F.col("device_id").isNull() & F.col("session_id").isNull()),
    ]


def table_write(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply the log maintenance commands to a copy of the log; return the written table."""
    out = table_dir or fresh_dir(spark, "play-log-maintained")
    write_commands(spark, read_table(spark, tables_dir, "play_log"), log_cleanup_commands(), out)
    return spark.read.schema(schemas.PLAY_LOG).parquet(out)


# Reference SQL (DuckDB) of the default statement: the curated ranking.
SQL_QUERY_SQL = CURATED_POPULARITY_SQL
