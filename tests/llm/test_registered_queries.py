"""The text queries and the corpus pipeline on untidy tables: every row keeps its place and its id."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fraudlens.llm import queries
from fraudlens.llm.text_batches import share_code

#: Ids that a float cannot hold.
LARGE = (1 << 60) + 1


@pytest.fixture(scope="module")
def untidy_dir(spark, odd_dir, tmp_path_factory):
    """A folder of text tables, some of whose documents have large, repeated or no ids."""
    share_code(spark)
    folder = str(tmp_path_factory.mktemp("untidy"))
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).where("doc_id < 400")
    near = F.when(F.col("doc_id") % 97 == 5, None).when(F.col("doc_id") % 89 == 7, LARGE).otherwise(F.col("doc_id") + LARGE)
    docs.withColumn("doc_id", near).write.parquet(os.path.join(folder, "documents.parquet"))
    for name in ("labels", "benchmark"):
        table = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        if name == "labels":
            table = table.withColumn("doc_id", F.col("doc_id") + LARGE)
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("query", [
    queries.document_languages, queries.document_fingerprints, queries.document_quality, queries.document_toxicity,
    queries.stored_tokens, queries.near_duplicates, queries.document_secrets, queries.document_rules])
def test_one_row_for_each_document(spark, untidy_dir, query):
    want = Counter(r[0] for r in spark.read.parquet(os.path.join(untidy_dir, "documents.parquet")).select("doc_id").collect())
    found = query(spark, untidy_dir)
    assert Counter(r[0] for r in found.select("doc_id").collect()) == want
    assert None in want and want[LARGE] > 1


def test_packing_and_pipeline_keep_ids(spark, untidy_dir):
    docs = spark.read.parquet(os.path.join(untidy_dir, "documents.parquet"))
    ids = {r[0] for r in docs.select("doc_id").collect()}
    pieces = queries.packed_sequences(spark, untidy_dir).collect()
    assert {r.doc_id for r in pieces} == ids
    assert sum(r.length == r.doc_tokens or r.start == 0 for r in pieces) >= docs.count()
    packed = {r.doc_id for r in corpus_pipeline.run(spark, untidy_dir).select("doc_id").distinct().collect()}
    assert packed < ids and len(packed) > len(ids) / 2
