"""Jobs over a landed CSV stage given as one row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import stage_records as S
from starmart.sources.tables import read_staged_records


def typed_stage_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good order-line records of the stage, converted to typed columns."""
    assessed = S.assess_table(read_staged_records(spark, source_dir), "order_details")
    return S.typed_rows(assessed, "order_details", keep=["stage_file", "record_no"])


def staging_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine list: every bad stage record with the reason it cannot load."""
    return S.stage_rejects(read_staged_records(spark, source_dir))


def varchar_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text column of the stage: values over the declared length and the longest length."""
    return S.varchar_length_violations(read_staged_records(spark, source_dir))


def stage_resent_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records landed more than once within the same stage file."""
    return S.resent_records(read_staged_records(spark, source_dir))
