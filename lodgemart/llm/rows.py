"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.session import scratch_folder


# Stands for a missing id where rows are matched.
NO_ID = -(2 ** 63)


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use, whatever the case."""
    taken = {name.lower() for name in df.columns}
    while stem.lower() in taken:
        stem = f"_{stem}"
    return stem


def held_out(key: str, folds: int, fold: int = 2) -> Column:
    """Whether the row falls in the test fold: crc32 of the id as text, modulo ``folds``."""
    crc = F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary"))
    return crc % folds == fold


def saved(df: DataFrame, purpose: str, rows_together: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage, so later steps survive lost executors without repeating
    the work, and read only the columns they need.  Rows of many megabytes need
    ``rows_together``, the most that are written or read at once: Parquet else
    holds a hundred of them before it looks at their size.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, purpose)}/rows"
    limits = ("parquet.block.row.count.limit", "parquet.page.row.count.limit") if rows_together else ()
    df.write.options(**{limit: rows_together for limit in limits}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: str | Column = "text") -> Column:
    """64-bit hash of a text; NULL counts as the empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.xxhash64(F.coalesce(column, F.lit("")))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` named by ``kept`` (doc_id, text_key), all columns, each once.

    Rows repeated with the same id and text are one document: one stays.
    """
    number, key, position = (fresh_name(docs, stem) for stem in ("id_key", "text_key", "copy_number"))
    known = lambda column: F.coalesce(column, F.lit(NO_ID))
    keyed = docs.withColumns({number: known(docs["doc_id"]), key: text_key(docs["text"])})
    names = kept.select(known(kept["doc_id"]).alias(number), F.col("text_key").alias(key))
    copies = Window.partitionBy(number, key).orderBy(number)
    return (keyed.join(names, [number, key], "left_semi")
            .withColumn(position, F.row_number().over(copies))
            .where(F.col(position) == 1).select(*[f"`{name}`" for name in docs.columns]))
