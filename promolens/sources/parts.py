"""Tables written as numbered parts, so a job rerun rewrites, never duplicates.

A table is a Parquet folder partitioned by ``batch``. Each write replaces one
part (``batch=<id>``) as a whole, so writing the same part twice leaves the
same table, and a job stopped midway is repaired by running it again. Readers
see the ``batch`` column and can take the latest version of a key or exclude
the part being rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH = "batch"


def write_part(df: DataFrame, table: str, part_id, folders: Sequence[str] = ()) -> None:
    """Replace part ``part_id`` of ``table`` with ``df``, in a folder per value of the columns ``folders``."""
    df.write.mode("overwrite").partitionBy(*folders).parquet(f"{table.rstrip('/')}/{BATCH}={part_id}")


def read_parts(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All parts of ``table`` with a string ``batch`` column; empty if none exist yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.StringType())])
    try:
        return spark.read.schema(full).parquet(table)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def without_part(df: DataFrame, part_id) -> DataFrame:
    from pyspark.sql import functions as F
    return df.where(F.col(BATCH) != str(part_id))
