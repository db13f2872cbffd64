"""Turns raw documents into packed training sequences, one written table after the other."""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.decontaminate import drop_contaminated
from fraudlens.llm.language import UNDETERMINED, fit_languages, language_of
from fraudlens.llm.packing import pack_documents
from fraudlens.llm.queries import read_table, tokenizer_definition
from fraudlens.llm.secret_scan import redact_secrets
from fraudlens.llm.simhash import drop_near_duplicates
from fraudlens.session import checkpoint_root


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in a language that labelled documents have; ``lang`` becomes the one found.

    Texts that are NULL or have no letter go. Without any labelled document no language is known.
    """
    found = language_of(fit_languages(docs))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), found(docs["text"]).alias("found"))
    rows = rows.where(F.col("found.lang") != UNDETERMINED)
    return rows.select(*[F.col("found.lang" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints at most three bits apart."""
    return drop_near_duplicates(docs, radius=3, shingle_words=3)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in token sequences of at most 2,048 ids."""
    return pack_documents(docs, tokenizer_definition("word_bpe_49k.json", os.environ["TOKENIZER_DIR"]), end_id=1, blanks=False)


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_items),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is written and read again."""
    folder = posixpath.join(checkpoint_root(spark), "fraudlens", "corpus", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"{number}_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
