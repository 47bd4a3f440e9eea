"""Reusable column expressions.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through.

    Spark orders NaN above every number (so ``NaN >= 30`` is true); survey
    semantics treat NaN as a missing answer instead.
    """
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c) -> Column:
    """True for NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def round_half_up(c, places: int) -> Column:
    """Round half away from zero (Spark's ``round``), for display values."""
    return F.round(_col(c), places)


def band_left_closed(c, edges: list[float]) -> Column:
    """Code 0..len(edges): the first i with ``c < edges[i]``; NULL/NaN fall last.

    With edges 18.5, 25, 30 this is the BMI weight category.
    """
    c = nan_to_null(c)
    expr = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        expr = F.when(c < F.lit(edges[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def band_right_closed(c, edges: list[float]) -> Column:
    """Code 0..len(edges): the first i with ``c <= edges[i]``; NULL/NaN fall last.

    With edges 4 and 8 this is the age group of the age-band code.
    """
    c = nan_to_null(c)
    expr = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        expr = F.when(c <= F.lit(edges[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def labels_text(c) -> Column:
    """A label map as ``key=value`` pairs sorted by key and joined by commas.

    NULL and empty maps give the empty string, so every series has one key.
    """
    c = _col(c)
    pairs = F.array_sort(F.map_entries(c))
    text = F.array_join(
        F.transform(pairs, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))),
        ",",
    )
    return F.coalesce(text, F.lit(""))


def at_risk(label) -> Column:
    """Binary at-risk truth: 1 when the label is at least 1, else 0 (NULL stays NULL)."""
    label = nan_to_null(label)
    return F.when(label >= 1, 1).when(label.isNotNull(), 0).cast("int")


def ge_null_safe(c, t) -> Column:
    """``c >= t`` as 0/1 with NULL treated as 0."""
    return F.coalesce((_col(c) >= t).cast("int"), F.lit(0))
