"""Releases: versions of several tables that readers change to together.

Every table is a view on its releases, of which each is one partition.  Which
release is current, and all that is known of the others, stands in one more
view, ``releases``.  Publishing, going back and removing each replace that view
in one step of the catalog, so all tables change at once or not at all.

A publication that stops before that step leaves readers where they were; it is
completed by running it again.  Releases may share the files of tables that did
not change.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmart.session import run_concurrently
from starmart.sources.warehouse import Warehouse

CURRENT, KEPT, REMOVED = "current", "kept", "removed"
NAME = re.compile(r"[A-Za-z0-9_.-]+")
LIST = "releases"


class Entry(NamedTuple):
    """A table in a release: its rows when published, where they lie, and whether the release can be read."""

    release: str
    table_name: str
    row_count: int
    path: str
    state: str


class Releases:
    def __init__(self, wh: Warehouse):
        self.wh, self.spark = wh, wh.spark

    def entries(self) -> list[Entry]:
        """All tables of all releases, in the order of publication; a few rows for each release."""
        if not self.wh.exists(LIST):
            return []
        return [Entry(*row) for row in self.wh.table(LIST).orderBy("position").drop("position").collect()]

    def history(self) -> DataFrame:
        """(release, table_name, row_count, state) of every table ever published."""
        return self.wh.table(LIST).select("release", "table_name", "row_count", "state")

    def current(self) -> str | None:
        """The release that readers see."""
        return next((e.release for e in self.entries() if e.state == CURRENT), None)

    def tables(self, release: str | None = None) -> dict[str, DataFrame]:
        """The tables of one release, by default of the current one.

        They stay in that release, whatever is published while they are read.
        """
        found = self.entries()
        release = release or next((e.release for e in found if e.state == CURRENT), None)
        paths = {e.table_name: e.path for e in found if e.release == release and e.state != REMOVED}
        if not paths:
            raise ValueError(f"there is no release {release!r}")
        return {name: self.spark.read.parquet(path) for name, path in paths.items()}

    def publish(self, release: str, tables: dict[str, DataFrame | str]) -> None:
        """Publish tables, or the folders that hold them, as a new release and let readers see it.

        A release is never changed: its name can be used again only if its
        publication did not finish.
        """
        if not NAME.fullmatch(release):
            raise ValueError(f"not a name for a release: {release!r}")
        known = self.entries()
        if any(e.release == release for e in known):
            raise ValueError(f"release {release!r} was published before")
        for name in tables:
            if self.wh.exists(name) and not self.wh.exists(f"{name}_releases"):
                raise ValueError(f"{name} is a table without releases")
        self.wh.create_database()
        if not self.wh.exists(LIST):
            self._replace_list([])

        def add(name: str, table: DataFrame | str) -> Entry:
            path = table if isinstance(table, str) else self.wh.write_version(table, name)
            return Entry(release, name, self._add_partition(release, name, path), path, CURRENT)

        new = run_concurrently([lambda n=n, t=t: add(n, t) for n, t in tables.items()], 4)
        for name in tables:
            self._show(name)
        self._replace_list([e._replace(state=KEPT) if e.state == CURRENT else e for e in known] + new)

    def go_back(self, release: str) -> None:
        """Let readers see an earlier release again; the ones after it are kept."""
        found = self.entries()
        if not any(e.release == release and e.state != REMOVED for e in found):
            raise ValueError(f"there is no release {release!r}")
        self._replace_list([e if e.state == REMOVED else e._replace(state=CURRENT if e.release == release else KEPT) for e in found])

    def remove_before(self, release: str) -> list[str]:
        """Remove all releases published before one; return the folders that are left to delete.

        Folders that this warehouse object wrote are deleted.  Those of
        earlier runs are only taken out of the catalog and returned, for the
        owner of the storage to delete.
        """
        found = self.entries()
        order = list(dict.fromkeys(e.release for e in found))
        if release not in order:
            raise ValueError(f"there is no release {release!r}")
        gone = set(order[:order.index(release)])
        if any(e.state == CURRENT for e in found if e.release in gone):
            raise ValueError("readers still see one of these releases")
        removed = [e for e in found if e.release in gone and e.state != REMOVED]
        self._replace_list([e._replace(state=REMOVED) if e.release in gone else e for e in found])
        for e in removed:
            self.spark.sql(f"ALTER TABLE {self._store(e.table_name)} DROP IF EXISTS PARTITION (release = '{e.release}')")
        still_used = {e.path for e in found if e.release not in gone}
        return [path for path in dict.fromkeys(e.path for e in removed) if path not in still_used and not self.wh.delete_version(path)]

    # -- catalog -------------------------------------------------------------------------------

    def _store(self, name: str) -> str:
        return self.wh.qualified(f"{name}_releases")

    def _add_partition(self, release: str, name: str, path: str) -> int:
        """Make the rows at ``path`` a partition of the table's releases; return their number."""
        rows = self.spark.read.parquet(path)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._store(name)} ({columns}, release STRING) USING parquet "
                       f"PARTITIONED BY (release) LOCATION '{self.wh.root}/releases/{name}'")
        if self.spark.table(self._store(name)).columns[:-1] != rows.columns:
            raise ValueError(f"{name} has other columns than in earlier releases")
        # A publication that stopped may have left this partition.
        self.spark.sql(f"ALTER TABLE {self._store(name)} DROP IF EXISTS PARTITION (release = '{release}')")
        self.spark.sql(f"ALTER TABLE {self._store(name)} ADD PARTITION (release = '{release}') LOCATION '{path}'")
        return rows.count()

    def _replace_list(self, entries: list[Entry]) -> None:
        rows = [f"({i}, '{e.release}', '{e.table_name}', {e.row_count}L, '{e.path}', '{e.state}')" for i, e in enumerate(entries)]
        none = "(-1, '', '', 0L, '', '')"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.wh.qualified(LIST)} AS SELECT * FROM VALUES {', '.join(rows) or none} "
                       "AS r(position, release, table_name, row_count, path, state) WHERE position >= 0")

    def _show(self, name: str) -> None:
        """Make the table's view, which follows the current release and has no rows before there is one."""
        if not self.wh.exists(name):
            columns = ", ".join(f"`{c}`" for c in self.spark.table(self._store(name)).columns[:-1])
            self.spark.sql(f"CREATE VIEW {self.wh.qualified(name)} AS SELECT {columns} FROM {self._store(name)} WHERE release = "
                           f"(SELECT max(release) FROM {self.wh.qualified(LIST)} WHERE state = '{CURRENT}')")
