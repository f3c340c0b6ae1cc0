"""Corpus jobs: each applies one operator to its whole table under ``root``.

Every job takes ``(spark, root)`` and returns one row per input row, document or
sequence piece. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import alignment, embedding_dedup, hash_forest, language, mixing, packing, personal_data, repeats, simhash, token_counts, vector_codes, warc
from farebox.llm.common import stored
from farebox.session import run_dir
from farebox.sources import read_table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens; one row per piece."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and read them back; one row per page."""
    path = run_dir(spark, "warc")
    warc.write_archives(read_table(spark, root, "pages"), path)
    return warc.with_payloads(warc.read_archives(spark, path))


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by source weights 1, 2, 3; one row per document with the words taken."""
    return mixing.taken_per_document(mixing.mix_sources(read_table(spark, root, "documents")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by SimHash: 3-word shingles, links at up to 3 differing bits."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, radius=3)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.95; one row per vector."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"), threshold=0.95)


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows to every embedding whose vec_id is divisible by 20."""
    rows = read_table(spark, root, "embeddings")
    return hash_forest.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=20)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in all documents; one row per document with counts and spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.as_text("base").cast("binary"), 256).alias("base_sha256"),
        personal_data.as_text("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents; a third of them, chosen by id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out)
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove 200-byte strings that repeat anywhere in all documents; one row per document."""
    kept = repeats.remove_repeats(read_table(spark, root, "documents"), length=200)
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of all documents, marking those with more than ``limit`` tokens."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Encode all embeddings in 16 bytes each; one row per vector with its error and that of its label."""
    rows = read_table(spark, root, "embeddings")
    coded, codebooks = vector_codes.compress_vectors(rows, carry=["label"])
    coded = stored(coded, "coded-vectors")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(stored(labels, "label-errors"), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256")
    )


def align_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of two tokenizers over all documents; one row per document."""
    docs = read_table(spark, root, "documents")
    return alignment.align_tokenizers(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
