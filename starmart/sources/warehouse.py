"""Staging and mart tables in one catalog database.

* Staging tables are typed Parquet tables created once (``IF NOT EXISTS``)
  and reloaded with ``INSERT OVERWRITE``, so a rerun replaces rows instead of
  appending them.
* Mart tables are replaced by writing a new version folder and then
  repointing a view at it.  A replace that fails before the repoint leaves the
  previous version in place, so readers never see a partial table.  Old
  versions are left for the caller to remove.  To change several tables
  together, and to go back, see ``releases``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import DECLARED_COLUMNS, TABLES, ddl
from starmart.session import delete_folder

# Tables are written more often than they are read, and this takes a fifth less room than the default.
COMPRESSION = "zstd"


class Warehouse:
    """Staging and mart tables of one database.

    With ``buckets``, the staging tables of orders and their lines are laid out
    by order_id in so many buckets, so that the fact is built without moving
    rows between machines.  That suits large tables of orders that all have
    few lines: a bucket is read by one task.
    """

    def __init__(self, spark: SparkSession, root: str, database: str, buckets: int = 0):
        self.buckets = buckets
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._written: set[str] = set()

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/{self.database}.db'"
        )

    def create_staging_tables(self, tables: list[str] = TABLES) -> None:
        """Create the typed staging tables ``stg_<table>``; existing tables are left as they are."""
        self.create_database()
        for t in tables:
            layout = f" CLUSTERED BY (order_id) INTO {self.buckets} BUCKETS" if self._bucketed(t) else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified('stg_' + t)} ({ddl(t)}) USING parquet "
                           f"OPTIONS (compression '{COMPRESSION}'){layout}")

    def _bucketed(self, table: str) -> bool:
        return self.buckets > 0 and table in ("orders", "order_details")

    def staging_columns(self, table: str) -> list[tuple[str, str]]:
        """(position, column, type) listing of a staging table as created."""
        fields = self.spark.table(self.qualified(f"stg_{table}")).schema.fields
        return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]

    def truncate_and_load(self, df: DataFrame, table: str) -> None:
        """Replace the rows of ``stg_<table>`` with ``df`` (columns in declared order)."""
        cols = [n for n, _, _ in DECLARED_COLUMNS[table]]
        if self._bucketed(table):
            # One task then writes each bucket, as one file.
            df = df.repartition(self.buckets, "order_id")
        df.select(*cols).write.insertInto(self.qualified(f"stg_{table}"), overwrite=True)

    def replace_table(self, df: DataFrame, name: str) -> str:
        """Materialise ``df`` as a new version of ``name``; return the version's path."""
        path = self.write_version(df, name)
        self.point_to(name, path)
        return path

    def write_version(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as a version of ``name`` that readers do not see yet; return its path."""
        path = f"{self.root}/tables/{name}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._written.add(path)
        return path

    def delete_version(self, path: str) -> bool:
        """Delete a version that this object wrote; leave any other path alone and return False."""
        if path not in self._written:
            return False
        self._written.remove(path)
        return delete_folder(self.spark, path)

    def point_to(self, name: str, path: str) -> None:
        """Let readers of ``name`` see the version at ``path``."""
        self.create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT * FROM parquet.`{path}`")

    def point_staging_to(self, table: str, path: str) -> None:
        """Let ``stg_<table>`` hold the rows of the version at ``path``."""
        if self._bucketed(table):
            return self.truncate_and_load(self.spark.read.parquet(path), table)
        self.spark.sql(f"ALTER TABLE {self.qualified('stg_' + table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.qualified(f"stg_{table}"))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def staging(self, tables: list[str] = TABLES) -> dict[str, DataFrame]:
        return {t: self.table(f"stg_{t}") for t in tables}
