"""Training corpus from raw documents: filter, drop near copies, cut repeated passages, redact, pack.

Every stage takes (spark, docs, folder) and works on all documents that the one
before kept. Each result is written as Parquet and read back, so a lost executor
costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.llm.ngram_join import near_copy_stage
from meteolake.llm.packing import packing_stage
from meteolake.llm.pii import redaction_stage
from meteolake.llm.quality_rules import quality_filter
from meteolake.llm.storage import stored
from meteolake.llm.substring_dedup import passage_stage
from meteolake.sources.tables import read_table

STAGES = [
    ("quality rules", quality_filter),
    ("near copies", near_copy_stage),
    ("repeated passages", passage_stage),
    ("personal data", redaction_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
