"""Evaluate expensive expressions exactly once per row.

Catalyst collapses adjacent projections and pushes filters into them, so
an expression such as ``from_json`` that later steps use several
times can end up copied into each use (and parsers run interpreted,
outside whole-stage code generation). Producing the values through a
generator stops that: the expressions are evaluated once inside
``inline(array(struct(...)))`` and later steps only read the output
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``df`` projected to ``keep`` plus one column per named expression,
    each evaluated once per row."""
    row = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(row)))
