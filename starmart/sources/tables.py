"""Source tables stored as Parquet, one ``<name>.parquet`` entry per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import DECLARED_COLUMNS, spark_schema


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read source table ``table`` (without the ``src_`` prefix) from ``source_dir``.

    Columns are selected in the declared order and cast to the declared types,
    so every later step sees the same schema whatever the files carry.  The
    projection is lazy: a job that needs two columns only scans two.
    """
    if table not in DECLARED_COLUMNS:
        raise ValueError(f"unknown source table {table!r}")
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/src_{table}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spark_schema(table).fields])


def read_staged_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed stage text: one row per CSV record of a stage file."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/staged_records.parquet").select(
        F.col("stage_file").cast("string"), F.col("record_no").cast("bigint"), F.col("record").cast("string")
    )
