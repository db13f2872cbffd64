"""The text operators applied to the tables of a data folder.

Each function takes the session and the folder and returns one row per document,
message or pair, from all rows and whole texts.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.decontaminate import contaminated
from fraudlens.llm.divergence import divergence_of, fit_references
from fraudlens.llm.fingerprint import edit_robustness
from fraudlens.llm.language import fit_languages, language_of
from fraudlens.llm.packing import pack_documents
from fraudlens.llm.quality import fit_quality, quality_of
from fraudlens.llm.secret_scan import BASE_RULES, find_secrets, spans_text
from fraudlens.llm.simhash import near_duplicate_groups
from fraudlens.llm.text_batches import bounded_sample, share_code
from fraudlens.llm.token_store import read_tokens, write_tokens
from fraudlens.llm.toxicity import fit_toxicity, toxicity_of
from fraudlens.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    share_code(spark)
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def held_out(doc_id="doc_id"):
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learnt from the ``lang`` of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def with_labels(docs: DataFrame, labels: DataFrame, label: str, per_value: int = 3000) -> DataFrame:
    """Texts to learn from: about ``per_value`` documents for each value of ``label``, none held out.

    The labels are sampled before the join, so their side has a bounded size, is broadcast, and no text is shuffled.
    """
    chosen = bounded_sample(labels.where(~held_out()), label, "doc_id", per_value).select("doc_id", label)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = fit_toxicity(with_labels(docs, read_table(spark, data_dir, "labels"), "toxic"))
    found = docs.select("doc_id", held_out().alias("held_out"), toxicity_of(lexicon)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                        F.col("found.weight").alias("lexicon_weight"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document and the probability that it is fit for training.

    Grades come from the labels of documents that are not held out: 0 for poor text, 1
    for good but toxic text, 2 for good and clean text.
    """
    docs = read_table(spark, data_dir, "documents")
    grades = read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))
    model = fit_quality(with_labels(docs, grades, "grade"))
    found = docs.select("doc_id", held_out().alias("held_out"), quality_of(model, 1)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.expected_grade", F.col("found.tail").alias("good_probability"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, before and after an edit of its second half."""
    return edit_robustness(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (16 hexadecimal digits) and near-duplicate group of each document."""
    found = near_duplicate_groups(read_table(spark, data_dir, "documents"), radius=3, shingle_words=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def of_kind(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    base = spans_text(of_kind(*(r.kind for r in BASE_RULES)))
    return found.select("row.doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def tokenizer_definition(name: str, folder: str | None) -> str:
    """JSON definition of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length, place and checksum of each document's token ids, as read back from a new compressed store."""
    path = posixpath.join(checkpoint_root(spark), "fraudlens", "tokens", uuid.uuid4().hex)
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_definition("byte_bpe_50k.json", tokenizer_dir),
                 end_id=0, blanks=True)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of documents packed into sequences of at most 2,048 tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_definition("word_bpe_49k.json", tokenizer_dir),
                            end_id=1, blanks=False)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least 80% of the five-word shingles of a benchmark item."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that tell poor text, and whether each document passes their limits and resembles a known language."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", divergence_of(fit_references(docs))("text").alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (F.col("divergence") <= 1)).alias("kept"), "divergence")
