"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes ``(spark, docs, root)`` and returns the documents it keeps, with
the columns of ``documents``; the last returns packed pieces. :func:`run` stores
what each stage returns and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import language, mixing, packing, personal_data, simhash
from farebox.llm.common import WORD_PATTERN, stored
from farebox.llm.jobs import tokenizer_path
from farebox.sources import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WORDS_PER_TASK = 10_000_000


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop null texts and texts without letters; label the others by their text.

    Where no document has a label to learn from, all with letters stay, as undetermined.
    """
    model = language.train(docs)
    found = language.identify(docs.select(*COLUMNS), model)
    return found.where(F.col("score") > 0 if model.languages else F.col("text").rlike(r"\p{L}")).select(
        "doc_id", "text", F.col("lang_pred").alias("lang"), "source", "n_chars"
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Of rows that repeat an id, one stays. A document without an id stays if no
    other of its group has one.
    """
    # Texts without an id go by their hash, placed above the ids in use.
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    docs = docs.select(*COLUMNS, F.coalesce("doc_id", by_text).alias("key"))
    groups = simhash.near_duplicates(docs.select(F.col("key").alias("doc_id"), "text"), shingle_words=3, radius=3)
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("first")).count()
    kept = docs.join(first, F.col("key") == F.col("first")).select(*COLUMNS, "key", "count")
    once, repeated = kept.where("count = 1"), kept.where("count > 1").dropDuplicates(["key"])
    return once.union(repeated).select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    docs = docs.select(*COLUMNS)
    clean = personal_data.redact(docs, personal_data.find_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and cut the sources to their target weights; a row per copy, shuffled over the shards.

    Where a source's target falls inside a document, that copy is cut after the
    last word taken and its words are joined by single spaces.
    """
    chosen = mixing.mix_sources(docs).where("words > 0")
    taken = stored(chosen.select(F.col("doc_id").alias("id_"), F.col("text_hash").alias("hash_"), "size", "words", "shard", "position"), "mix-taken")
    largest = taken.groupBy("shard").agg(F.sum("words").alias("words")).agg(F.max("words")).first()[0] or 0
    # A shard larger than a task should write is dealt to several, each with a random part of it.
    parts = -(-largest // WORDS_PER_TASK) or 1
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORD_PATTERN})")), F.lit(1), F.col("words").cast("int")), " ")
    text = F.when(F.col("words") < F.col("size"), first_words).otherwise(F.col("text"))
    same = F.col("doc_id").eqNullSafe(F.col("id_")) & (F.xxhash64("text") == F.col("hash_"))
    mixed = docs.join(taken, same).withColumn("text", text)
    return (
        mixed.withColumn("n_chars", F.length("text").cast("long"))
        .repartition("shard", F.pmod("position", F.lit(parts)))
        .sortWithinPartitions("shard", "position")
        .select(*COLUMNS)
    )


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the mixed documents into sequences of at most 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
