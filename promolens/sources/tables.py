"""Readers for the input tables.

Tables are Parquet files or folders named after the table inside one data
folder. Every read declares its schema, so a renamed or retyped column fails
fast instead of silently turning into nulls, and Catalyst can prune columns
and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; a column that is not stored raises."""
    path, schema = table_path(data_dir, name), TABLE_SCHEMAS[name]
    missing = set(schema.fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table with the columns, types and order in which it is stored, for audits."""
    return spark.read.parquet(table_path(data_dir, name))


def read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offers")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiles")


def read_offer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_events")


def read_transcript_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transcript_lines")


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType,
                    mode: str = "FAILFAST") -> DataFrame:
    """One row per JSON line, lists and objects included, with a declared schema.

    A declared field that no line has raises, so a renamed field never turns into
    nulls. By default a malformed line fails the read; ``mode="PERMISSIVE"`` keeps it
    as an all-null row (add a ``_corrupt_record`` field to the schema to keep its text).
    """
    keys = F.json_object_keys("value")
    found = spark.read.text(path).agg(*[F.max(F.array_contains(keys, f)).alias(f) for f in schema.fieldNames()],
                                      F.count(F.lit(1)).alias("lines")).first()
    missing = [f for f, seen in zip(schema.fieldNames(), found) if not seen]
    if missing and found[-1]:
        raise ValueError(f"no line of {path} has the fields {missing}")
    return spark.read.schema(schema).option("mode", mode).json(path)


@dataclass(frozen=True)
class Inputs:
    """The three inputs of the offer test, as lazily read DataFrames."""

    offers: DataFrame
    profiles: DataFrame
    offer_events: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(read_offers(spark, data_dir), read_profiles(spark, data_dir),
                  read_offer_events(spark, data_dir))


def load_json_inputs(spark: SparkSession, offers: str, profiles: str, offer_events: str) -> Inputs:
    """The three inputs from JSON-lines files or folders, one path each."""
    paths = {"offers": offers, "profiles": profiles, "offer_events": offer_events}
    return Inputs(*[read_json_lines(spark, path, TABLE_SCHEMAS[name]) for name, path in paths.items()])
