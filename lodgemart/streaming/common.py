"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgemart.schema import TableSpec
from lodgemart.sources.sinks import path_exists, write_once
from lodgemart.sources.tables import conform


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def read_stream(spark: SparkSession, path: str, spec: TableSpec,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or a single file (read
    through its folder with a file-name filter).  The declared schema is
    given up front, as a stream source requires."""
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if _is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return conform(reader.parquet(path), spec)


def run_until_caught_up(df: DataFrame, work_dir: str, name: str, output_mode: str,
                        batch_fn: Callable[[DataFrame, int], None]) -> None:
    """Process everything available through ``batch_fn`` and stop.

    The checkpoint lives in ``<work_dir>/checkpoints/<name>``; a later run
    with the same ``work_dir`` resumes after the last committed batch.
    """
    query = (df.writeStream.outputMode(output_mode)
             .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoints/{name}")
             .foreachBatch(batch_fn)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder (replaced on replay)."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All micro-batch outputs of ``table`` with their ``batch`` number; an
    empty frame of ``schema`` when nothing was written yet."""
    if path_exists(spark, table):
        return spark.read.schema(f"{schema}, batch int").parquet(table)
    return spark.createDataFrame([], f"{schema}, batch int")


class VersionedTable:
    """A table that each micro-batch replaces by a new version of itself.

    Every version is a whole table in a folder of its own, ``version=<batch>``,
    which appears only when complete; readers take the newest.  Versions that
    this object wrote are removed once a newer one stands, so the table does
    not grow with the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.written: list[int] = []

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def read(self, before: float = math.inf) -> DataFrame:
        """The newest version, or the newest from a batch before ``before``; empty if there is none."""
        versions = [v for v in self._versions() if v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(max(versions)))

    def _versions(self) -> list[int]:
        if not path_exists(self.spark, self.path):
            return []
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        names = [status.getPath().getName() for status in self._files(path).listStatus(path)]
        return [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]

    def _files(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Store ``df`` as the version of batch ``version``; a replayed batch keeps what it wrote before."""
        new = not path_exists(self.spark, self._folder(version))
        write_once(df, self._folder(version))
        for old in self.written:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder(old))
            self._files(path).delete(path, True)
        self.written = [version] if new else []
        return self.read()

    def merge(self, changed: DataFrame, key: str, version: int) -> DataFrame:
        """Store the version before with the rows of ``changed`` in place of those with the same key."""
        marked = (self.read(before=version).withColumn("__new", F.lit(0))
                  .unionByName(changed.withColumn("__new", F.lit(1))))
        values = [name for name in changed.columns if name != key]
        latest = marked.groupBy(key).agg(F.max_by(F.struct(*values), "__new").alias("__v"))
        return self.write(latest.select(key, *[F.col(f"__v.{name}").alias(name) for name in values]), version)
