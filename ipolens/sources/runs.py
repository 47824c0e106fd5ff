"""Runs of a job that can be stopped anywhere and started again.

Every run writes its tables into a folder of its own and, last of all, a marker.
Only runs with a marker count: a run that was cut off has none, so the next one
takes its number and replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from .files import write_table


def finished_runs(spark: SparkSession, out: str) -> list[int]:
    """The numbers of all finished runs in the folder ``out``, in order."""
    try:
        rows = spark.read.schema("number int").parquet(f"{out}/finished").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(row["number"] for row in rows)


def run_folder(out: str, run: int) -> str:
    return f"{out}/runs/{run}"


def finish_run(spark: SparkSession, out: str, run: int) -> None:
    """Make the run count. Nothing is written for it afterwards."""
    write_table(spark.range(1).selectExpr(f"{run} as number"), f"{out}/finished/run={run}")


def table_of_runs(spark: SparkSession, out: str, name: str, runs: list[int]) -> DataFrame | None:
    """The rows that some runs wrote as their part of a table."""
    return spark.read.parquet(*[f"{run_folder(out, run)}/{name}" for run in runs]) if runs else None
