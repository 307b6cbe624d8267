"""Row selection that keeps costly expressions from being evaluated twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, decided after ``df`` is computed.

    Catalyst pushes an ordinary filter below the projections that define its
    columns, substituting their expressions into the condition; for a
    column computed by an expensive expression (a ring walk, a parse) that
    evaluates it twice per row. A predicate inside a generator is not pushed
    down, so the expression runs once, in its projection.
    """
    keep = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(keep).alias("_keep")).drop("_keep")
