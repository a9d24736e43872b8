"""Period-over-period comparisons.

The change against the previous calendar month is a join of an aggregated
table with itself shifted by one month, not a ``lag`` window: a window would
put every month of one key (say one payment method) into one task, while the
join keeps the work spread over (key, month) pairs and tells a missing
previous month (null change) apart from an earlier month that exists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_over_month(df: DataFrame, keys: list[str], month_col: str, value_col: str,
                     out_col: str, out_type: str | None = None) -> DataFrame:
    """Add ``out_col`` = value minus the same keys' value in the previous calendar month.

    ``df`` holds one row per (keys, month_col); the change is null when the
    previous month has no row.
    """
    prev = df.select(*[F.col(k).alias(f"__p_{k}") for k in keys],
                     F.add_months(F.col(month_col), 1).alias("__p_month"),
                     F.col(value_col).alias("__p_value"))
    cond = reduce(lambda a, b: a & b,
                  [df[k].eqNullSafe(prev[f"__p_{k}"]) for k in keys],
                  df[month_col] == prev["__p_month"])
    change = F.col(value_col) - F.col("__p_value")
    if out_type:
        change = change.cast(out_type)
    return (df.join(prev, cond, "left")
            .withColumn(out_col, change)
            .select(*df.columns, out_col))
