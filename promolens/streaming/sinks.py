"""Changelog sinks: per-batch parts plus a reader that takes each key's latest row.

Tables that a batch has to be compared with are also split into blocks, a folder for each
range of event ids or group of files, so that a batch reads the blocks it touches and
not the whole table, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens.sources import parts

BLOCK = "block"
ID_BITS = 20  # a block of ids holds about a million events
FILE_BLOCKS = 64


def batch_part(batch_id: int) -> str:
    """Zero-padded, so part names sort in batch order."""
    return f"{batch_id:012d}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    parts.write_part(df, table, batch_part(batch_id))


def id_block() -> Column:
    return F.coalesce(F.shiftright("event_id", ID_BITS), F.lit(-1)).cast("long")


def file_block() -> Column:
    return F.pmod(F.xxhash64("file"), F.lit(FILE_BLOCKS)).cast("long")


def write_blocks(df: DataFrame, table: str, batch_id: int, block: Column) -> None:
    """Write one batch's part with a folder for each block."""
    parts.write_part(df.withColumn(BLOCK, block).repartition(BLOCK), table, batch_part(batch_id), [BLOCK])


def earlier_rows(batch: DataFrame, table: str, schema: T.StructType, batch_id: int, block: Column) -> DataFrame:
    """What earlier batches wrote to the blocks that the rows of ``batch`` fall in."""
    touched = batch.agg(F.collect_set(block)).first()[0]
    rows = parts.read_parts(batch.sparkSession, table, T.StructType([*schema.fields, T.StructField(BLOCK, T.LongType())]))
    return rows.where(F.col(BLOCK).isin(touched) & (F.col(parts.BATCH) < batch_part(batch_id))).drop(BLOCK)


def latest(spark: SparkSession, table: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row of every key across all parts of a changelog table."""
    return latest_rows(parts.read_parts(spark, table, schema), keys).select(*schema.names)


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(parts.BATCH).desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", parts.BATCH)


def run_available(query_builder, checkpoint: str):
    """Start a stream over everything available now, wait for it, and return it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
