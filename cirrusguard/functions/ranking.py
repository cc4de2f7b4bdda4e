"""Global row numbers without a single-task window.

A window without ``partitionBy`` sorts everything in one task.  Here the ordering is split into a coarse
leading key (few distinct values, e.g. a score or a hash bucket) and the rest: the coarse buckets are counted,
each bucket gets the number of rows before it, and rows are numbered inside their bucket in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, coarse: list[tuple[str, Column, bool]], fine: list[Column],
                      out: str = "row_number", by: tuple[str, ...] = ()) -> DataFrame:
    """Number rows 1..n (per ``by`` group) in the order (coarse keys, then ``fine``).

    ``coarse`` lists (name, non-NULL expression, ascending) for the leading order keys; ``fine`` are the
    remaining sort expressions (use a unique tiebreak for a repeatable numbering).
    """
    names = [name for name, _, _ in coarse]
    keyed = df.withColumns({name: expr for name, expr, _ in coarse})
    order = [F.col(name).asc() if asc else F.col(name).desc() for name, _, asc in coarse]
    counts = keyed.groupBy(*by, *names).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = F.sum("_bucket_rows").over(
        Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_before", F.coalesce(before, F.lit(0))).drop("_bucket_rows")
    inside = Window.partitionBy(*by, *names).orderBy(*fine)
    return (keyed.join(offsets, [*by, *names])
            .withColumn(out, F.col("_before") + F.row_number().over(inside))
            .drop("_before", *names))
