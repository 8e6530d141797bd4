"""Numbers that tell documents apart where their ids don't.

Tables merged from several sources can hold rows without a ``doc_id`` and different
texts under one. Stages that join on a document's number need one for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """The documents with ``name``: their ``doc_id`` if it stands for one text only, else a hash of id and text.

    Repeated rows get the same number. Without missing or shared ids, nothing is joined.
    """
    doc_id, own = F.col("doc_id"), F.xxhash64("doc_id", "text")
    texts = docs.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("low"), F.max(F.xxhash64("text")).alias("high"))
    unclear = texts.filter("doc_id IS NULL OR low < high").select(F.col("doc_id").alias("__unclear"))
    if unclear.isEmpty():
        return docs.withColumn(name, doc_id)
    # Rows without an id stay out of the join, which would send them all to one task.
    known = docs.filter(doc_id.isNotNull()).join(unclear, doc_id == F.col("__unclear"), "left")
    known = known.withColumn(name, F.when(F.col("__unclear").isNull(), doc_id).otherwise(own)).drop("__unclear")
    return known.unionByName(docs.filter(doc_id.isNull()).withColumn(name, own))
