"""Turns raw documents into token ids for training, in five stages.

Every stage takes the session, the documents that the stage before kept, and
the folder of the other tables (``labels``, ``benchmark``).  ``run`` applies
them in order and stores each stage's result as Parquet in the session's
shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.benchmark_walk import find_passages
from dabba.llm.chunk_bpe import encode_documents
from dabba.llm.line_edit_join import drop_repeated_lines
from dabba.llm.membership import without
from dabba.llm.pair_ranking import keep_good, learn_quality
from dabba.llm.scratch import settle
from dabba.llm.shingle_join import near_duplicate_groups


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a ranking learned from labelled pairs calls good."""
    return keep_good(docs, learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier line repeats, and documents of which nothing is left."""
    kept = drop_repeated_lines(docs).where("n_removed = 0 or text != ''")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long"))
                               .otherwise(F.col("n_chars")))
    return kept.select(*(F.col(f"`{name}`") for name in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    return without(docs, "doc_id", settle(groups.where("doc_id != component_id").select("doc_id"), "near-duplicates"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, "doc_id", settle(leaks.select("doc_id").distinct(), "leaks"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode whole texts to token ids and decode them again."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
