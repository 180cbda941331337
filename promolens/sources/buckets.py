"""Tables stored in buckets of a key, so that later joins and groupings on it need no shuffle of the table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUCKETS = 64


def _new_name() -> str:
    return f"bucketed_{uuid.uuid4().hex}"


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``df`` to the new folder ``path``, one file per bucket, and return the stored table."""
    name = _new_name()
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).mode("errorifexists").saveAsTable(name))
    return df.sparkSession.table(name)


def open_bucketed(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = BUCKETS) -> DataFrame:
    """A table that an earlier session wrote with the same key and number of buckets."""
    name, columns = _new_name(), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
              f"INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return spark.table(name)
