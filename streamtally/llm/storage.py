"""Tables that an operator writes for its own later steps, in the folder the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.session import fresh_dir

#: Rows up to which a side of a join is sent to every executor; beyond it both sides are shuffled.
BROADCAST_ROWS = 500_000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written as Parquet in the shared folder and read again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, a few short columns, marked for broadcasting if it has at most ``most`` rows."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
