"""Token counts of whole texts, without producing the tokens.

Null and empty texts count no tokens. Repeated rows are counted one by one, and
extra columns of the input pass through. Texts may be of any length.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.byte_bpe import broadcast_file, token_counter, vocabulary_file
from meteolake.sources.tables import read_table

MAX_TOKENS = 1024


def with_token_counts(docs: DataFrame, vocabulary: str, column: str = "n_tokens") -> DataFrame:
    """The documents with the number of tokens of ``text`` under a byte-level BPE ``.json`` vocabulary."""
    content = broadcast_file(docs.sparkSession, vocabulary)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = token_counter(content.value)
        return texts.map(lambda text: counter.count(text or ""))

    return docs.withColumn(column, count("text"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a 1,024-token context."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, vocabulary_file("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
