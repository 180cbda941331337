"""Exact quantiles by selection, on made-up values."""

import numpy as np
import pytest

from promolens.operators.selection import exact_quantiles


@pytest.mark.parametrize("fetched", [20_000, 5])  # with 5, ranks are narrowed down over several rounds
def test_quantiles_equal_those_of_the_sorted_values(spark, fetched):
    rng = np.random.default_rng(1)
    columns = {"normal": rng.normal(size=4000) ** 5, "few": rng.integers(0, 3, 4000).astype(float), "same": np.full(4000, 7.0),
               "hot": np.where(rng.random(4000) < 0.4, 1.0, rng.normal(size=4000)), "wide": np.r_[np.inf, -np.inf, 10.0 ** rng.integers(-300, 300, 3998)]}
    rows = list(zip(*(c.tolist() for c in columns.values()), [None] * 3999 + [1.0], [None] * 4000))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*columns, "one", "none"]))
    counts = {**dict.fromkeys(columns, 4000), "one": 1, "none": 0}
    found = exact_quantiles(df, counts, [0.0, 0.25, 0.5, 0.75, 0.999], fetched)
    for name, values in columns.items():
        ordered = np.sort(values)
        for p, q in zip([0.0, 0.25, 0.5, 0.75, 0.999], found[name]):
            at = p * 3999
            below, above = ordered[int(at)], ordered[int(np.ceil(at))]
            assert q == pytest.approx(below if below == above else below + (above - below) * (at - int(at)), rel=1e-12), (name, p)
    assert found["one"] == [1.0] * 5 and found["none"] == [None] * 5
