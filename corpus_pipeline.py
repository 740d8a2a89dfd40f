"""Prepare a text corpus for training: filter, deduplicate, mix and pack its documents.

Each stage takes the documents that the one before kept, as a table of
``doc_id``, ``text``, ``lang``, ``source`` and further columns, and the folder
with the input tables.  ``run`` writes every stage's result to the session's
shared folder and reads it again, so a failure never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textops.llm.common import stored
from textops.llm.duplicates import keep_one_per_group
from textops.llm.language import keep_known_languages
from textops.llm.mixing import mix_documents
from textops.llm.packing import pack_corpus
from textops.llm.toxicity import keep_harmless
from textops.session import table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below the limit; null and empty texts are judged like texts without any word."""
    return keep_harmless(docs, table(spark, tables_dir, "labels"))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the identifier knows; gibberish, null texts and texts without letters go."""
    return keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; rows that repeat an id and text are one."""
    return keep_one_per_group(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
