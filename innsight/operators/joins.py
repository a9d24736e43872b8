"""Join helpers that keep broadcast decisions honest.

Only tables with a size bound that does not grow with the data (the room-type
and service catalogues and the price list) are broadcast explicitly. Every other dimension is
left to adaptive query execution, which switches a join to broadcast at run
time only when the measured size of a side is under
``spark.sql.autoBroadcastJoinThreshold`` and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Catalogue tables whose row count is fixed regardless of business volume.
FIXED_SIZE_TABLES = frozenset({"room_types", "services", "service_prices"})


def catalogue(df: DataFrame) -> DataFrame:
    """Mark a fixed-size catalogue table for broadcast."""
    return F.broadcast(df)
