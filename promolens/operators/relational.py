"""Sort and preview operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered_sort(df: DataFrame, order: list[Column], buckets: list[tuple[Column, bool]],
                  position: str = "position") -> DataFrame:
    """Full sort by ``order`` plus a 1-based ``position`` column, without one-task windows.

    ``buckets`` are coarse ``(expression, ascending)`` pairs that sort the same
    way as ``order`` (for example the sort's leading column and a short prefix
    of its tie-breaker), with nulls last. Rows are numbered inside each bucket
    and shifted by the row count of all earlier buckets; only the small
    bucket-count table is ordered globally, and a hot value of the leading
    column is still split by the finer bucket parts.
    """
    names = [f"_b{i}" for i in range(len(buckets))]
    keyed = df.withColumns({n: expr for n, (expr, _) in zip(names, buckets)})
    bucket_order = [F.col(n).asc_nulls_last() if asc else F.col(n).desc_nulls_last()
                    for n, (_, asc) in zip(names, buckets)]
    sizes = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(*names, F.coalesce(F.sum("_n").over(
        Window.orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    numbered = keyed.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*names).orderBy(*order)))
    # Null buckets (a missing sort value) match too, so every row gets its position.
    offsets = offsets.withColumnsRenamed({n: f"{n}_at" for n in names})
    out = numbered.join(offsets, [F.col(n).eqNullSafe(F.col(f"{n}_at")) for n in names])
    return (out.withColumn(position, (F.col("_offset") + F.col("_rank")).cast("long"))
            .drop(*names, *[f"{n}_at" for n in names], "_offset", "_rank").orderBy(position))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None,
            position: str | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable only with ``order_by`` (planned as a top-k)."""
    if order_by is None:
        return df.limit(n)
    top = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    if position is None:
        return top
    # The top-k result holds at most n rows, so numbering it in one window is bounded.
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return top.withColumn(position, F.row_number().over(w).cast("long"))
