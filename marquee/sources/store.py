"""The stored tables as a series of changes left them.

A job that changes tables opens a :class:`Store`, reads them through it and
commits the new contents. With a root folder of its own, each run starts from
what the run before it committed; without one, from the given tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.ids import max_id
from marquee.session import work_dir
from marquee.sources import snapshots
from marquee.sources.tables import read_table

#: Tables whose rows get new ids, and the column that holds them.
ID_COLUMNS = {"app_users": "user_id", "favorite_list": "favorite_id", "movie_likes": "movie_id"}


class Store:
    """Tables under ``root``, or those in the folder ``base`` as long as no version has them."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None, base: str | None = None):
        self.spark, self.base = spark, base
        self.versions = snapshots.versions(spark, root) if root else []
        self.root = root or work_dir(spark, job)
        self.path: str | None = None
        self._highest: dict[str, int] = {}

    def table(self, name: str) -> DataFrame:
        """The newest contents of a table."""
        for version in reversed(self.versions):
            if name in (version.tables or ()):
                return snapshots.read_version_table(self.spark, version.path, name)
        if self.base is None:
            raise ValueError(f"no version holds {name}")
        return read_table(self.spark, self.base, name)

    def highest_id(self, name: str, table: DataFrame | None = None) -> int:
        """The highest id ever issued in a table: as saved, or as found in its rows if that is higher."""
        if name not in self._highest:
            saved = max(((v.issued or {}).get(name, 0) for v in self.versions), default=0)
            self._highest[name] = max(saved, max_id(self.table(name) if table is None else table, ID_COLUMNS[name]))
        return self._highest[name]

    def commit(self, tables: dict[str, DataFrame], result: str = "outcomes") -> DataFrame:
        """Write ``tables`` as one version, marked complete last with the highest ids issued; read ``result`` back."""
        before = {name: self.highest_id(name) for name in tables if name in ID_COLUMNS}
        version, self.path = snapshots.new_version_path(self.root)
        for name, table in tables.items():
            table.write.parquet(f"{self.path}/{name}")
        issued = {name: max(highest, max_id(self.written(name), ID_COLUMNS[name])) for name, highest in before.items()}
        snapshots.mark_complete(self.spark, self.root, version, self.path, None, list(tables), issued)
        return self.written(result)

    def written(self, name: str) -> DataFrame:
        """A table of the version that this run committed."""
        return snapshots.read_version_table(self.spark, self.path, name)
