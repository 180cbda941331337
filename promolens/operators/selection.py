"""Exact quantiles of large columns by selection instead of sorting.

The wanted ranks are hemmed in by approximate quantiles just below and above them.
Counting the rows below, at and between these two values tells where each rank lies, and
the search goes on there. Every round leaves well under a hundredth of the rows, until
few enough remain to be fetched, so no task ever holds a column.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FETCHED_VALUES = 20_000
ACCURACY = 2_000


@dataclass
class Search:
    """The row of ``rank`` (from 0) among the ``inside`` rows of a column between two values, both left out."""

    column: str
    rank: int
    inside: int
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def rows(self) -> Column:
        """The column's values that are still searched, null elsewhere."""
        v = F.col(self.column)
        bounds = [v > F.lit(self.low)] * (self.low is not None) + [v < F.lit(self.high)] * (self.high is not None)
        return F.when(reduce(lambda a, b: a & b, bounds, v.isNotNull()), v)

    def narrow(self, a: float, b: float, below: int, at_a: int, between: int, at_b: int) -> None:
        """Go on in the range between the values a and b, or beyond them, that holds the rank."""
        steps = [(below, None, self.low, a), (at_a, a, None, None), (between, None, a, b), (at_b, b, None, None),
                 (self.inside - below - at_a - between - at_b, None, b, self.high)]
        for size, value, low, high in steps:
            if self.rank < size:
                self.inside, self.value, self.low, self.high = size, value, low, high
                return
            self.rank -= size


def select_ranks(df: DataFrame, wanted: list[Search], fetched: int = FETCHED_VALUES) -> None:
    """Fill in the value of every search over the double columns of ``df``."""
    while large := [s for s in wanted if s.value is None and s.inside > fetched]:
        near = lambda s: [max(0.0, min(1.0, s.rank / s.inside + d)) for d in (-2 / ACCURACY, 2 / ACCURACY)]
        edges = df.agg(*[F.percentile_approx(s.rows(), near(s), ACCURACY) for s in large]).first()
        counts = df.agg(*[c for s, (a, b) in zip(large, edges) for v in [s.rows()] for c in (
            F.count_if(v < a), F.count_if(v == a), F.count_if((v > a) & (v < b)), F.count_if((v == b) & F.lit(a != b)))]).first()
        for i, (s, (a, b)) in enumerate(zip(large, edges)):
            s.narrow(a, b, *counts[4 * i:4 * i + 4])
    small = [s for s in wanted if s.value is None]
    if not small:
        return
    held = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("search"), s.rows().alias("v")) for i, s in enumerate(small)])))
    counts = held.where("v IS NOT NULL").groupBy("search", "v").count().toPandas().sort_values(["search", "v"])
    for i, values in counts.groupby("search"):
        upto = values["count"].cumsum().to_numpy()
        small[i].value = float(values["v"].to_numpy()[upto.searchsorted(small[i].rank, side="right")])


def exact_quantiles(df: DataFrame, counts: dict[str, int], probabilities: list[float],
                    fetched: int = FETCHED_VALUES) -> dict[str, list[float | None]]:
    """Quantiles of double columns, interpolated between neighbouring rows; ``counts`` tells how many values each has."""
    places = {(c, p): p * (n - 1) for c, n in counts.items() if n for p in probabilities}
    searches = {(c, rank): Search(c, rank, counts[c]) for (c, _), at in places.items() for rank in (int(at), int(-(-at // 1)))}
    select_ranks(df, list(searches.values()), fetched)

    def quantile(column: str, p: float) -> float | None:
        if (column, p) not in places:
            return None
        at = places[column, p]
        below, above = searches[column, int(at)].value, searches[column, int(-(-at // 1))].value
        return below if below == above else below + (above - below) * (at - int(at))

    return {c: [quantile(c, p) for p in probabilities] for c in counts}
