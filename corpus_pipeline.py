"""From raw documents to a tokenised training corpus, stage by stage.

Each stage takes (spark, docs, folder of the tables) and returns the documents that
it keeps; the last one returns them as token ids. ``run`` writes every stage's
result to the cluster's shared folder and reads it again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from takeover_watch.llm.benchmark_leaks import drop_benchmark_leaks
from takeover_watch.llm.byte_pairs import tokenize_documents
from takeover_watch.llm.exact_duplicates import drop_exact_duplicates
from takeover_watch.llm.near_duplicates import drop_near_duplicates
from takeover_watch.llm.quality import drop_poor_documents
from takeover_watch.sources.tables import read_table
from takeover_watch.workspace import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return drop_poor_documents(docs, read_table(spark, folder, "labels"))


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each exact text."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: shingles of 4 words, 4 differing bits at most."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def untested_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_benchmark_leaks(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, the token ids and the text decoded from them."""
    return tokenize_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", different_documents),
    ("near duplicates", dissimilar_documents),
    ("benchmark leaks", untested_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
