"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes the documents that the step
before it kept, as a table read from storage; run() applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.mixing import mixed_documents
from lapse.llm.near_duplicates import similar_groups
from lapse.llm.packing import pack_documents, tokenizer_file
from lapse.llm.quality import good_documents
from lapse.llm.repeated_lines import drop_repeated_lines
from lapse.session import hand_over_small_batches, run_dir
from lapse.sources.sinks import ROW_KEY, read_table, with_row_keys, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality."""
    hand_over_small_batches(spark)
    return good_documents(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines repeated across documents, and documents of which nothing is left."""
    hand_over_small_batches(spark)
    kept = drop_repeated_lines(docs).where("n_dropped = 0 or trim(text) <> ''").drop("n_lines", "n_dropped")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id.

    Rows are told apart by their texts alone: those without an id, or with the
    id of another text, are kept like any other.
    """
    hand_over_small_batches(spark)
    rows = with_row_keys(docs, "near-duplicates")
    groups = similar_groups(rows, ROW_KEY).join(rows.select(ROW_KEY, "doc_id"), ROW_KEY)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW_KEY}")
    return rows.join(kept, ROW_KEY, "left_semi").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source the words that its weight gives it."""
    hand_over_small_batches(spark)
    mixed = mixed_documents(docs, block_words=256)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise, and pack into sequences of 4096 tokens."""
    hand_over_small_batches(spark)
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored as Parquet."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{step}")
    return docs
