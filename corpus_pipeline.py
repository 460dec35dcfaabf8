"""Turns a raw document table into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir) on all documents that the one before it
kept. All but the last return the columns of ``docs`` as they were.
"""

from pyspark.sql import DataFrame, SparkSession

from streamtally.llm import decontamination, packing, quality_classifier, quality_rules, simhash
from streamtally.llm.storage import written

STAGES = [
    ("quality classifier", quality_classifier.keep_good_documents),
    ("quality rules", quality_rules.keep_good_documents),
    ("near-duplicates", simhash.keep_one_of_each),
    ("benchmark decontamination", decontamination.drop_leaking_documents),
    ("packing", packing.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
