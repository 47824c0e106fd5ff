"""File sinks and sources: Parquet staging tables, the wide IPO CSV and JSON reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..operators.wide import ENRICHED_COLUMNS, HEADERS, order_wide

# Date layout of the published CSV.
CSV_DATE_FORMAT = "dd-MMM-yyyy"
# Spark trims text in CSV files unless told otherwise.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs write their tables under it")
    return d.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/ipolens/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing what the same run wrote there) and
    return the table read back, which cuts the lineage."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_staging(df: DataFrame, path: str) -> bool:
    """Write a staging table unless it is empty; returns whether it wrote."""
    if df.isEmpty():
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def write_ipo_csv(ipos: DataFrame, path: str) -> None:
    """Write the wide table as CSV with the published headers, in published
    order (year ascending with NULLs last), dates as ``dd-MMM-yyyy``."""
    cols = []
    for c in ipos.columns:
        typ = dict(ipos.dtypes)[c]
        v = F.date_format(F.col(c), CSV_DATE_FORMAT) if typ == "date" else F.col(c)
        cols.append(v.alias(HEADERS.get(c, c)))
    order_wide(ipos).select(*cols).write.mode("overwrite").option("header", True).option(
        "escape", '"').option("encoding", "UTF-8").options(**KEEP_SPACES).csv(path)


def read_ipo_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide IPO CSV back: headers map to typed columns, unknown headers
    are ignored and missing ones become NULL columns. Empty fields are NULL and
    text such as ``NA`` stays text."""
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("inferSchema", False).option("enforceSchema", False).options(**KEEP_SPACES).csv(path))
    by_header = {h: c for c, h in HEADERS.items()}
    present = {by_header[h]: h for h in raw.columns if h in by_header}
    cols = []
    for c, t in ENRICHED_COLUMNS:
        if c not in present:
            cols.append(F.lit(None).cast(t).alias(c))
            continue
        v = F.col(f"`{present[c]}`")
        v = F.when(v != "", v)
        if t == "date":
            v = parse_date(v)
        elif t in ("double", "int", "bigint"):
            v = v.try_cast(t)
        cols.append(v.alias(c))
    return raw.select(*cols)


def write_report(report: DataFrame, path: str) -> None:
    """Write a report as one JSON file of records."""
    report.coalesce(1).write.mode("overwrite").json(path)
