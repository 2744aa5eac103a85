"""Writing job outputs.

Parquet files cannot be updated in place, so every change is written as a
new snapshot in a folder the caller names; such a folder must not exist yet
(``write_new`` never replaces data).  Appends go to per-batch sub-folders
(``batch=<id>``) that the job itself creates and, when the same batch is
run again, rewrites whole, so a retry never appends twice.

Outputs that a retried job must find again go through ``write_once``: rows
are written to a hidden folder beside the target and moved there when
complete, so the target is either absent or whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lodgemart.session import checkpoint_root


def write_new(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, which must not exist yet."""
    df.write.mode("errorifexists").parquet(path)


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return the table read back.

    Reading it back freezes the values: later changes to the inputs of
    ``df`` (a price change, say) do not reach the snapshot.
    """
    write_new(df, path)
    return df.sparkSession.read.parquet(path)


def append_batch(df: DataFrame, table_path: str, batch_id: str | int) -> None:
    """Write ``df`` as batch ``batch_id`` of an append-only table.

    The batch lands in its own folder, so writing the same batch again
    replaces it instead of appending it twice.
    """
    df.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch={batch_id}")


def write_once(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path``; it is written from ``df`` unless it is there already."""
    spark = df.sparkSession
    if not path_exists(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        staged = f"{folder}/.{name}.{uuid.uuid4().hex[:12]}"
        write_new(df, staged)
        jvm = spark.sparkContext._jvm
        source, target = jvm.org.apache.hadoop.fs.Path(staged), jvm.org.apache.hadoop.fs.Path(path)
        if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
            raise OSError(f"could not move {staged} to {path}")
    return spark.read.parquet(path)


def append_missing(df: DataFrame, table_path: str, batch_id: str | int, key: str) -> DataFrame:
    """Add the rows of ``df`` whose ``key`` the table does not hold yet to batch ``batch_id``.

    Rows already stored stay, so running the same batch again neither repeats
    nor loses any.  Returns the rows that were added.
    """
    spark = df.sparkSession
    if path_exists(spark, table_path):
        stored = spark.read.schema(df.schema).parquet(table_path).select(key)
        df = df.join(stored, key, "left_anti").select(*df.columns)
    checkpoint_root(spark)
    added = df.checkpoint(eager=True)
    added.write.mode("append").parquet(f"{table_path.rstrip('/')}/batch={batch_id}")
    return added
