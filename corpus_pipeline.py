"""Turn raw documents into padded training batches.

Each stage gets the documents that the one before it kept, reads other tables from the
tables folder where it needs them, and its result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontaminate import drop_contaminated
from tidewater.llm.line_dedup import drop_common_lines
from tidewater.llm.near_duplicates import drop_near_duplicates
from tidewater.llm.packing import pack_documents
from tidewater.llm.queries import default_tokenizer, learning_labels
from tidewater.llm.tokens import count_tokens
from tidewater.llm.toxicity import drop_toxic
from tidewater.session import materialize, read_table


def without_toxic_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the compression classifier doesn't call toxic."""
    return drop_toxic(docs, learning_labels(spark, tables_dir))


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    kept = drop_common_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that benchmark items don't make up a twentieth of."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def into_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The padded batch and place of every document that is left."""
    return pack_documents(materialize(count_tokens(docs, default_tokenizer()), "token-counts"))


STAGES = [
    ("toxicity", without_toxic_texts),
    ("line dedup", without_shared_lines),
    ("near duplicates", without_near_copies),
    ("decontamination", without_benchmark_texts),
    ("packing", into_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
