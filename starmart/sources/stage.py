"""A stage of gzip-compressed CSV files, one folder per table.

Writing: header record, comma separated, a field quoted only when it holds a
comma, quote or line break (inner quotes doubled), blanks kept, null as an
empty field, dates as yyyy-MM-dd, binary as lower-case hex.  Every table is
written by the executors as many part files; nothing passes through the
driver.

Reading: the files are read by position with the declared column list, one
header record skipped per file, quoted fields may span lines, and a record
with the wrong number of fields fails the read.  Conversion to the declared
types (``conform_to_schema``) fails the load on any value that does not
convert or is too long.  Empty strings come back as null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.conversion import convert, failure_code
from starmart.schemas import DECLARED_COLUMNS, binary_columns, spark_schema

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "compression": "gzip",
}

# A compressed file is read by one task, so its number of records is bounded.
RECORDS_PER_FILE = 500_000

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}


def encode_binary_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rewrite binary columns as lower-case hex text; null stays null."""
    return df.withColumns({c: F.lower(F.hex(F.col(c))) for c in cols}) if cols else df


def export_csv(df: DataFrame, path: str, compression: str | None = "gzip") -> int:
    """Write ``df`` as header CSV at ``path``, replacing what was there; return the row count.

    The count is observed while writing, so the table is scanned once.
    """
    obs = Observation(f"export_{abs(hash(path))}")
    options = dict(CSV_WRITE_OPTIONS)
    if compression:
        options["compression"] = compression
    else:
        options.pop("compression")
    options["maxRecordsPerFile"] = str(RECORDS_PER_FILE)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**options).csv(path)
    return int(obs.get["rows"])


def stage_tables(spark: SparkSession, tables: dict[str, DataFrame], stage_dir: str, parallel: int = 4,
                 staged: Callable[[str], object] | None = None) -> DataFrame:
    """Land each table under ``stage_dir/<name>/`` as gzip CSV; return a manifest (table_name, rows).

    Up to ``parallel`` tables are written at the same time (one Spark job
    each), so small tables do not wait behind large ones.  ``staged`` is told
    the name of each table that is done.
    """
    from starmart.session import run_concurrently

    def export(name: str, df: DataFrame):
        encoded = encode_binary_columns(df, binary_columns(name) if name in DECLARED_COLUMNS else [])
        rows = export_csv(encoded, f"{stage_dir.rstrip('/')}/{name}")
        if staged:
            staged(name)
        return name, rows

    manifest = run_concurrently([lambda n=n, d=d: export(n, d) for n, d in tables.items()], parallel)
    return spark.createDataFrame(manifest, "table_name string, rows bigint")


def read_staged_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The staged files of ``table`` as text columns in declared order."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n, _, _ in DECLARED_COLUMNS[table]])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Convert text columns to the declared types; a bad or over-long value fails the job.

    Values are converted once; the check then only compares the input with
    its converted value, and it is part of the column's own expression, so it
    cannot be pruned away while the column is written.
    """
    fields = spark_schema(table).fields
    text = df.select(*[F.nullif(F.col(n), F.lit("")).alias(n) for n, _, _ in DECLARED_COLUMNS[table]])
    converted = text.select(
        *[F.col(n).alias(f"t_{n}") for n, _, _ in DECLARED_COLUMNS[table]],
        *[convert(F.col(n), kind).alias(f"c_{n}") for n, kind, _ in DECLARED_COLUMNS[table]],
    )
    out = []
    for f, (name, kind, limit) in zip(fields, DECLARED_COLUMNS[table]):
        value, typed = F.col(f"t_{name}"), F.col(f"c_{name}")
        code = failure_code(value, kind, limit, converted=typed)
        message = F.concat(
            F.lit(f"cannot load {table}.{name}: "),
            F.when(code == 2, F.lit(f"longer than {limit} characters: ")).otherwise(F.lit("not a valid value: ")),
            F.substring(value, 1, 80),
        )
        out.append(F.when(code != 0, F.raise_error(message)).otherwise(typed).cast(f.dataType).alias(name))
    return converted.select(*out)
