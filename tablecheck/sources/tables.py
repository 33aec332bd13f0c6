"""Table sources: resolve a table name to a DataFrame.

Checks never open files themselves; they ask a source.  A source answers three questions
without scanning data: which names exist, the schema of a name, and the DataFrame for it.

* ``ParquetFolderSource`` - one ``<name>.parquet`` per table in a folder (or object store).
* ``JdbcSource`` (in ``sources.jdbc``) - tables of a relational database.
* ``OverlaySource`` - another source with some names re-pointed, used for repaired tables
  so that later rules see a repair without the original ever being overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecheck.session import list_names, path_exists, path_state


class TableSource:
    """Base class: name lookup is exact and case-sensitive."""

    spark: SparkSession

    def names(self) -> list[str]:
        raise NotImplementedError

    def exists(self, name: str | None) -> bool:
        return name is not None and name in set(self.names())

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    def location(self, name: str) -> str | None:
        """Storage path of a table, when it has one (used to refuse self-overwrites)."""
        return None

    def state(self, name: str) -> str | None:
        """A text that differs once the table's data has changed; None if that can't be told."""
        return None

    def columns(self, name: str) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in self.read(name).schema.fields]


class ParquetFolderSource(TableSource):
    """Tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._names: list[str] | None = None
        self._frames: dict[str, DataFrame] = {}

    def names(self) -> list[str]:
        if self._names is None:
            self._names = [
                n[: -len(".parquet")] for n in list_names(self.spark, self.folder) if n.endswith(".parquet")
            ]
        return self._names

    def exists(self, name: str | None) -> bool:
        if name is None:
            return False
        if self._names is not None:
            return name in self._names
        return path_exists(self.spark, self.location(name))

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def state(self, name: str) -> str:
        return path_state(self.spark, self.location(name))

    def read(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame; its footers are read once per name."""
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.location(name))
        return self._frames[name]


class DataFrameSource(TableSource):
    """Tables given as DataFrames, e.g. views built by a caller."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self.spark = spark
        self.tables = dict(tables)

    def names(self) -> list[str]:
        return sorted(self.tables)

    def read(self, name: str) -> DataFrame:
        return self.tables[name]


class OverlaySource(TableSource):
    """A source with some names re-pointed to staged copies (written parquet folders)."""

    def __init__(self, base: TableSource, overrides: dict[str, str] | None = None):
        self.base = base
        self.spark = base.spark
        self.overrides: dict[str, str] = dict(overrides or {})

    def names(self) -> list[str]:
        return sorted(set(self.base.names()) | set(self.overrides))

    def exists(self, name: str | None) -> bool:
        return name is not None and (name in self.overrides or self.base.exists(name))

    def location(self, name: str) -> str | None:
        return self.overrides.get(name) or self.base.location(name)

    def repoint(self, name: str, path: str) -> None:
        self.overrides[name] = path

    def read(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.spark.read.parquet(self.overrides[name])
        return self.base.read(name)
