"""Building blocks shared by the streaming jobs.

``stream_table`` reads a stored table as a file stream with its declared
schema. ``VersionedTable`` is a small current-state table kept as one folder
per micro-batch id plus a log of committed ids: a retried batch rewrites its
own folder, and a batch only ever reads versions older than itself, so no
plan overwrites the path it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradejot.schemas import TABLES
from tradejot.sources.tables import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a file stream (a folder of part files, or one file)."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


_LOG = T.StructType([T.StructField("version", T.LongType(), False)])


class VersionedTable:
    """A small table replaced once per micro-batch, readable at any committed version."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.root}/_versions")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def latest_before(self, version: int | None = None) -> int | None:
        log = self._log()
        if log is None:
            return None
        if version is not None:
            log = log.filter(F.col("version") < version)
        return log.agg(F.max("version")).first()[0]

    def read(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={version}")

    def current(self) -> DataFrame:
        return self.read(self.latest_before())

    def commit(self, df: DataFrame, version: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.root}/v={version}"
        )
        self.spark.createDataFrame([(version,)], _LOG).write.mode("append").parquet(
            f"{self.root}/_versions"
        )
