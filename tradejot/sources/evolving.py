"""A Parquet table whose columns can be added, renamed and dropped without rewriting its files.

Files keep the columns they were written with. Beside them a small log says, for
each version of the schema, which columns the table has and under which name files
hold them. Reading asks for the stored names, so files from before a column was
added give null for it. A dropped column's name can be used again: the new column
gets a stored name of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = "version bigint, place int, name string, stored string, type string"


class EvolvingTable:
    """The table in folder ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _log(self) -> list[T.Row]:
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.path}/columns").orderBy("version", "place").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def columns(self) -> list[T.Row]:
        """The current columns, in order; none before the first rows are written."""
        log = self._log()
        return [c for c in log if c.version == log[-1].version]

    def _set_columns(self, version: int, columns: Iterable[tuple[str, str, str]]) -> None:
        rows = [(version, place, *column) for place, column in enumerate(columns)]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/columns")

    def append(self, rows: DataFrame) -> None:
        """Add rows; the first ones say which columns the table has, later ones may lack some."""
        if not self.columns():
            self._set_columns(1, [(f.name, f.name, f.dataType.simpleString()) for f in rows.schema])
        columns = self.columns()
        if unknown := set(rows.columns) - {c.name for c in columns}:
            raise ValueError(f"the table has no column {', '.join(sorted(unknown))}")
        stored = [F.col(c.name).cast(c.type).alias(c.stored) for c in columns if c.name in rows.columns]
        rows.select(*stored).write.mode("append").parquet(f"{self.path}/rows")

    def change(self, add: Mapping[str, T.DataType], rename: Mapping[str, str], drop: Iterable[str]) -> None:
        """Rename, drop, then add columns; renamed and added ones come last. Only the log is written."""
        log, columns = self._log(), {c.name: (c.stored, c.type) for c in self.columns()}
        version = log[-1].version + 1
        for old, new in [*rename.items(), *((name, None) for name in drop)]:
            if old not in columns:
                raise ValueError(f"the table has no column {old}")
            if new in columns:
                raise ValueError(f"the table has a column {new} already")
            kept = columns.pop(old)
            if new is not None:
                columns[new] = kept
        used = {c.stored.lower() for c in log}
        for name, dtype in add.items():
            if name in columns:
                raise ValueError(f"the table has a column {name} already")
            columns[name] = (f"{name} ({version})" if name.lower() in used else name, dtype.simpleString())
        self._set_columns(version, [(name, *kept) for name, kept in columns.items()])

    def read(self) -> DataFrame:
        columns = self.columns()
        schema = T.StructType([T.StructField(c.stored, T.DataType.fromDDL(c.type)) for c in columns])
        return self.spark.read.schema(schema).parquet(f"{self.path}/rows").toDF(*(c.name for c in columns))
