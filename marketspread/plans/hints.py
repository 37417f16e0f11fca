"""Plan hints that hold at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def fence(df: DataFrame) -> DataFrame:
    """Keep later filters from being pushed below an expensive projection.

    Spark pushes a filter on a derived column through the projection that
    derives it by inlining the expression, so a decode would run twice per
    row (once in the filter, once in the projection) and the inlined
    condition can outgrow whole-stage code generation.  Filters do not cross
    a generator's output, so the rows pass through a one-element ``inline``.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
