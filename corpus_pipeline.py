"""A pipeline from raw documents to token ids for language-model training.

Stages, in order: keep text like that labelled good, remove passages that recur across documents, keep one of each
group of near duplicates, drop documents with benchmark items, and encode what is left. Every stage is a function of
``(spark, docs, data_dir)``; its result is stored and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.llm import byte_bpe, decontamination, importance_sampling, line_chunks, simhash_groups
from tablestage.llm.text import stored, table, with_others_aside


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents sampled by their importance for text like that labelled good."""
    labels = table(spark, data_dir, "labels")
    return with_others_aside(docs, lambda d: importance_sampling.resample(d, labels))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; ``n_chars`` follows the text."""
    cleaned = with_others_aside(docs, line_chunks.remove_repeated_passages)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", F.coalesce(length, "n_chars")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash_groups.without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    benchmark = table(spark, data_dir, "benchmark")
    return with_others_aside(docs, lambda d: decontamination.without_contaminated(d, benchmark))


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with whether they decode to its text again; columns with the names of the results are replaced."""
    docs = docs.drop("token_ids", "decoded", "n_tokens", "round_trip")
    path = byte_bpe.default_ranks()
    # Stored in between, so encoders and decoders do not fill the workers' memory at the same time.
    coded = stored(byte_bpe.encode(docs, path), "token-ids")
    decoded = byte_bpe.decode(coded, path).withColumn("n_tokens", (F.length("token_ids") / 4).cast("bigint"))
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return decoded.select(*[c for c in docs.columns if c != "text"], "token_ids", "n_tokens", same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", remove_repeated_passages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("byte-level BPE encoding and decoding", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored before the next stage reads it."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline-stage")
    return docs
