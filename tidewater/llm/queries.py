"""Corpus jobs over a folder of Parquet tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontaminate import find_items
from tidewater.llm.line_dedup import drop_common_lines
from tidewater.llm.merkle import fold, proof_digest, prove_rows, row_digest
from tidewater.llm.near_duplicates import similar_groups
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality import judge_quality
from tidewater.llm.ranked_search import best_documents
from tidewater.llm.shards import interleave
from tidewater.llm.substring_dedup import drop_repeated_passages
from tidewater.llm.tokens import count_tokens, token_checksums, write_token_files
from tidewater.llm.toxicity import THRESHOLD, score_texts
from tidewater.llm.url_rules import judge_urls
from tidewater.llm.warc import read_archives, write_archives
from tidewater.session import fresh_output, materialize, read_table

#: Hosts and path starts that the page crawl lets in or keeps out.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses because ten documents or more
    share them, and a digest of the text that stays."""
    kept = drop_common_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, URL_RULES)) + " AS rules(host, path, verdict)")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives that store equal payloads once, and list the
    records that the archives hold."""
    path = fresh_output(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    return read_archives(spark, path)


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents in id order, each with an end id, and read
    back where each document lies, how long it is and a checksum of its ids."""
    path = fresh_output(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, default_tokenizer(), end_id=2)
    return token_checksums(spark, path).withColumnRenamed("id", "doc_id")


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The padded batch of every document, by its length in tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(materialize(count_tokens(docs, default_tokenizer()), "token-counts"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items every document holds, and whether they make up enough of it
    to call it contaminated."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules."""
    return judge_quality(read_table(spark, tables_dir, "documents")).drop("rejected_by")


def held_out() -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def learning_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").where(~held_out())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones.

    The others are held out, so that accuracy can be checked on them.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, learning_labels(spark, tables_dir)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words it loses because twenty words around them occur
    earlier in the corpus, and a digest of the words that stay."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's shingle set, and the group of near copies it belongs to."""
    found = similar_groups(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's digest, roots and proof, and whether the proof accepts the document.

    About one document in seven is presented with a wrong length, to show that its proof
    then leads elsewhere.
    """
    docs = read_table(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    wrong = row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    leaves = docs.select("doc_id", "lang", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                         F.when(altered, wrong).alias("altered"))
    folded = fold(F.coalesce("altered", "leaf"), F.col("proof"))
    return prove_rows(leaves).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def mixed_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with every source in proportion in each shard.

    Shards have equally many rows, which the column ``law`` says.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(rows, shards=8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                             F.lit(None).cast("int").alias("grown_shard"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)
