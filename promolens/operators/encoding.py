"""Dictionary codes, label re-coding and min-max scaling."""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.session import cut_lineage

PLACE_BITS = 33  # monotonically_increasing_id keeps a row's place within its partition in these


def dense_sorted_codes(df: DataFrame, col: str, code_col: str = "code") -> DataFrame:
    """Number the distinct non-null values of ``col`` 1..n in ascending byte order.

    The values are sorted over all tasks by ranges sampled from the values themselves,
    so those that begin alike spread as well as any others. The sorted values are kept in
    the shared folder, which fixes the ranges; a value's code is its place in its range
    plus the sizes of all ranges before. Only these sizes, one per task, come together. The
    result does not depend on partitioning, row order or repeated rows.
    """
    values = cut_lineage(df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col))
    placed = values.select(col, F.spark_partition_id().alias("_range"),
                           F.monotonically_increasing_id().bitwiseAND((1 << PLACE_BITS) - 1).alias("_place"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_range").select(
        col, (F.col("_offset") + F.col("_place") + 1).cast("long").alias(code_col))


class _Columns(Params):
    """The columns to scale."""

    columns = Param(Params._dummy(), "columns", "columns to scale", TypeConverters.toListString)

    def __init__(self, **values):
        super().__init__()
        self._set(**values)


class RangeScaler(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the smallest and largest value of columns; one aggregate over the rows given to ``fit``."""

    def _fit(self, df: DataFrame) -> RangeScalerModel:
        columns = self.getOrDefault("columns")
        ranges = df.agg(*[f(F.col(c).cast("double")) for c in columns for f in (F.min, F.max)]).first()
        known = [math.nan if x is None else x for x in ranges]
        return RangeScalerModel(columns=columns, lows=known[::2], highs=known[1::2])


class RangeScalerModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """``(x - min) / (max - min)`` per column, with learned constants; it can be saved and applied to new rows.

    A column whose min equals its max becomes 0; null stays null.
    """

    lows = Param(Params._dummy(), "lows", "smallest values", TypeConverters.toListFloat)
    highs = Param(Params._dummy(), "highs", "largest values", TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        def scaled(name: str, low: float, high: float) -> Column:
            x = F.col(name).cast("double")
            return F.when(x.isNotNull(), F.lit(0.0) if low == high else (x - F.lit(low)) / F.lit(high - low))
        return df.withColumns({c: scaled(c, lo, hi) for c, lo, hi in
                               zip(*map(self.getOrDefault, ("columns", "lows", "highs")))})


def recode_by_label_order(labels: list[tuple[int, str]]) -> dict[int, int]:
    """Old code to new code when a vocabulary is re-coded by sorting its labels."""
    by_label = sorted(labels, key=lambda pair: pair[1])
    return {code: i + 1 for i, (code, _) in enumerate(by_label)}
