"""The corpus operations with production settings, each over its whole table.

Every function takes the session and the folder of input tables, and returns
one row for each document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    lexical_search,
    line_dedup,
    mixing,
    ngram_join,
    quality_rules,
    sharding,
    token_counts,
    token_files,
    vector_codes,
    vector_search,
)
from gridlake.session import new_run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each text to token ids and decode them, with digests of both."""
    ranks = byte_bpe.read_rank_file()
    decoded = byte_bpe.encode_and_decode(documents(spark, folder).select("doc_id", "text"), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def piece_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each text, and whether it exceeds a 4,096-token context."""
    model = token_counts.read_model()
    counted = documents(spark, folder).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of each document, and which document stays."""
    return exact_dedup.exact_groups(documents(spark, folder))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that three or more documents share."""
    kept = line_dedup.drop_shared_lines(documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = sharding.shard(documents(spark, folder), 16)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def word_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all texts to files and read each document back."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, token_files.read_tokenizer(), 2)
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weights 5, 2 and 1 takes."""
    plan = mixing.mixing_plan(documents(spark, folder))
    taken = F.col("epochs") * F.col("size") + F.col("extra")
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each text, and whether it is kept."""
    docs = documents(spark, folder)
    rules = quality_rules.order_rules(docs, quality_rules.PROSE_RULES)
    values = quality_rules.measures(F.col("text"))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = docs.select("doc_id", "text", *(values[name].alias(name) for name in base))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    known = values | {name: F.col(name) for name in base}
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(quality_rules.passes(known, rules))
    return counted.withColumn("base_failed", failed).withColumn("kept", kept).drop("text")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document, linked by 90 % of their three-word shingles."""
    return ngram_join.similar_groups(documents(spark, folder))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, without menus, adverts and other surroundings."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return html_text.main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for each embedding, with the error it makes."""
    return vector_codes.compress(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding, among all others."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return vector_search.top_scores(vectors, F.col("vec_id") % 100 == 0, 10)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, to spot leaked test items."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return lexical_search.rank_documents(documents(spark, folder), items, 20)
