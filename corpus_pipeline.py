"""Prepares a corpus for training: good documents, by the rules, once each, mixed and packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import line_rules, mixing, packing, quality, simhash
from ledgerline.llm.common import documents, stored

#: Each stage works on what the one before it kept.
STAGES = [
    ("quality classifier", quality.good_documents),
    ("quality rules", line_rules.documents_by_rules),
    ("near-duplicates", simhash.one_of_each_group),
    ("source mixture", mixing.mixed_documents),
    ("packing", packing.packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
