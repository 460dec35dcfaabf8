"""Connected components of users linked through shared groups, without pairing users.

Users and groups (for instance an IP address on one day) form a bipartite graph.
Each round, a user points to the least user that it shares a group with, pointers are
followed to their ends, and users with the same end become one.  The next round
only holds these and the groups that still have several of them, so a large group costs its
rows once and not in every round.  No user-user pairs are ever formed: a group
of n users costs n rows rather than n^2.  Each step is written once to
the shared folder, which cuts the lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.session import fresh_dir


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, "components", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ends(pointers: DataFrame) -> DataFrame:
    """``n, label`` with each pointer followed to its end, which points to itself."""
    while True:
        then = pointers.select(F.col("n").alias("label"), F.col("label").alias("end"))
        pointers = _written(pointers.join(then, "label").select("n", F.col("end").alias("label"), F.expr("end != label").alias("moved")), "pointers")
        if pointers.where("moved").isEmpty():
            return pointers.select("n", "label")


def components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """``node, label`` where label is the least node of the node's connected component.

    ``memberships`` holds (node, group) rows; nodes are comparable values
    (strings compare in binary UTF-8 order).  Iterates until no group has several labels.
    """
    edges = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).dropna().distinct()
    edges = _written(edges, "edges")
    labels = edges.select("n", F.col("n").alias("label")).distinct()
    while True:
        several = edges.groupBy("g").agg(F.min("n").alias("least"), F.max("n").alias("most")).where("least != most")
        linked = _written(edges.join(several.select("g", "least"), "g"), "linked")
        if linked.isEmpty():
            return labels.select(F.col("n").alias(node), "label")
        ends = _ends(linked.groupBy("n").agg(F.min("least").alias("label")))
        edges = _written(linked.join(ends, "n").select(F.col("label").alias("n"), "g").distinct(), "edges")
        then = ends.select(F.col("n").alias("label"), F.col("label").alias("end"))
        labels = _written(labels.join(then, "label", "left").select("n", F.coalesce("end", "label").alias("label")), "labels")
