"""Labelled ``(lo, hi]`` bins and code-to-label maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_column(c: Column, edges: list, codes: list | None = None) -> Column:
    """Code of the ``(edges[i], edges[i+1]]`` bin holding ``c``; null outside all.

    A ``when`` chain rather than ``Bucketizer``: the bins are closed on the
    right, and the expression stays inside generated code.
    """
    codes = codes or list(range(1, len(edges)))
    expr = None
    for code, lo, hi in zip(codes, edges[:-1], edges[1:]):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(None).cast("int"))


def label_map(pairs: list) -> Column:
    """A literal map from code to label, for fixed vocabularies."""
    items = []
    for code, label in pairs:
        items += [F.lit(code), F.lit(label)]
    return F.create_map(*items)


def decode(c: Column, pairs: list) -> Column:
    """Code to display label; an unknown code becomes null."""
    return F.try_element_at(label_map(pairs), c)


def encode(c: Column, pairs: list) -> Column:
    """Label to code for a fixed vocabulary; an unknown label becomes null."""
    return F.try_element_at(label_map([(label, code) for code, label in pairs]), c)
