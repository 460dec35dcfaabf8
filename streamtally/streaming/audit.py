"""Compares what a counting job has saved with what it has published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def counts_in_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``userName, windowStart, count`` in the saved window state of a counting job.

    ``checkpoint`` is that given to ``jobs.start_login_counts``; the job must not be running.
    """
    path = f"{checkpoint}/counts"
    operators = spark.read.format("state-metadata").load(path).where("operatorName = 'stateStoreSave'")
    operator = operators.agg(F.max("operatorId")).first()[0]
    state = spark.read.format("statestore").option("operatorId", operator).load(path)
    # the key holds the grouping columns in their order, the value the running count
    names = state.schema["key"].dataType.names
    return state.select(
        F.col("key")[names[0]].alias("userName"), F.unix_millis(F.col("key")[names[1]]["start"]).alias("windowStart"),
        F.col("value")[state.schema["value"].dataType.names[-1]].alias("count"),
    )


def state_differences(saved: DataFrame, published: DataFrame) -> DataFrame:
    """``userName, windowStart, saved, published`` of the windows whose totals differ or that one side lacks.

    Windows that were published before they were saved are counted again when the job resumes;
    those that were saved only have lost their published record.
    """
    columns = ["userName", "windowStart"]
    both = saved.select(*columns, F.col("count").alias("saved")).join(published.select(*columns, F.col("count").alias("published")), columns, "full_outer")
    return both.where(~F.col("saved").eqNullSafe(F.col("published")))
