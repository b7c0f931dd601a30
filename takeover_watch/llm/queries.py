"""Corpus jobs over stored tables: each takes a session and the folder of the tables.

Vocabulary files are found in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from takeover_watch.llm.benchmark_leaks import benchmark_leaks
from takeover_watch.llm.byte_pairs import encode_documents
from takeover_watch.llm.exact_duplicates import exact_duplicates
from takeover_watch.llm.language_model import score_documents
from takeover_watch.llm.main_text import extract_main_text
from takeover_watch.llm.near_duplicates import near_duplicates
from takeover_watch.llm.personal_data import personal_data_report
from takeover_watch.llm.quality import quality_scores
from takeover_watch.llm.quality_rules import judge_quality
from takeover_watch.llm.secrets import secrets_report
from takeover_watch.llm.token_counts import token_counts
from takeover_watch.sources.tables import read_table

#: Groups of equal texts, as DuckDB states them.
DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW g AS (PARTITION BY coalesce(text, ''))
"""


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_personal_data(spark: SparkSession, base_folder: str) -> DataFrame:
    """Where each document names people's mail, IP addresses, cards or phone numbers, to redact them."""
    return personal_data_report(read_table(spark, base_folder, "documents"))


def duplicate_documents(spark: SparkSession, base_folder: str) -> DataFrame:
    """Which documents repeat another one exactly, and which copy stays."""
    return exact_duplicates(read_table(spark, base_folder, "documents")).drop("text_key")


def document_token_counts(spark: SparkSession, base_folder: str) -> DataFrame:
    """Tokens per document, to plan context lengths and budgets."""
    return token_counts(read_table(spark, base_folder, "documents"), _vocabulary("word_bpe_49k.json"))


def document_log_probabilities(spark: SparkSession, base_folder: str) -> DataFrame:
    """How likely each document is under a model of the corpus, to find odd ones."""
    return score_documents(read_table(spark, base_folder, "documents"))


def page_main_text(spark: SparkSession, base_folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts and comments."""
    return extract_main_text(read_table(spark, base_folder, "pages"))


def document_encodings(spark: SparkSession, base_folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them, to check a tokenised corpus."""
    return encode_documents(read_table(spark, base_folder, "documents"), _vocabulary("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, base_folder: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return near_duplicates(read_table(spark, base_folder, "documents")).drop("text_key")


def document_secrets(spark: SparkSession, base_folder: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens."""
    return secrets_report(read_table(spark, base_folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, base_folder: str) -> DataFrame:
    """Documents that hold a passage of a test set, which would spoil its results."""
    return benchmark_leaks(read_table(spark, base_folder, "documents"),
                           read_table(spark, base_folder, "benchmark")).drop("text_key")


def document_quality(spark: SparkSession, base_folder: str) -> DataFrame:
    """A learned quality score for every document, and whether it is good enough to keep."""
    return quality_scores(read_table(spark, base_folder, "documents"),
                          read_table(spark, base_folder, "labels")).drop("text_key")


def document_rule_verdicts(spark: SparkSession, base_folder: str) -> DataFrame:
    """Which documents to keep by rules that were weighed against each other, with the figures behind it."""
    return judge_quality(read_table(spark, base_folder, "documents"))
