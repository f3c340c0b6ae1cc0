"""Token counts of documents by two tiers of remembered words, without shuffling words.

The first tier is a table of the corpus's most frequent words and their lengths
in tokens, sent to every task; the second is each worker's own cache for what
the table misses. Words meet the tokenizer only when both miss.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import nlargest
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import utf8
from farebox.llm.subwords import LONGEST_CACHED, ByteLevelTokenizer, Remembered


def _largest(counts: dict[str, int], most: int) -> dict[str, int]:
    return counts if len(counts) <= most else dict(nlargest(most, counts.items(), key=itemgetter(1)))


def frequent_words(docs: DataFrame, tokenizer_file: str, most: int = 32_768) -> dict[str, int]:
    """About the ``most`` most frequent words of all texts (``text``), with their lengths in tokens.

    Every task counts all its words, dropping rare ones whenever it holds eight
    times ``most``, and hands on one summary of at most ``most`` words. Summaries
    are merged in a tree, so neither tasks nor the driver hold more than a few.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, counts = ByteLevelTokenizer(tokenizer_file), Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokenizer.words(text.as_py().decode("utf-8", "replace")))
                if len(counts) > 8 * most:
                    counts = Counter(_largest(counts, 4 * most))
        kept = _largest({w: n for w, n in counts.items() if len(w) <= LONGEST_CACHED}, most)
        pairs = pa.array([list(kept.items())], pa.map_(pa.string(), pa.int64()))
        yield pa.RecordBatch.from_arrays([pairs], ["counts"])

    def merge(a: dict[str, int], b: dict[str, int]) -> dict[str, int]:
        total = Counter(a)
        total.update(b)
        return _largest(total, most)

    summaries = docs.select(utf8("text").alias("text")).mapInArrow(summarize, "counts map<string, long>")
    found = summaries.rdd.map(itemgetter(0)).treeAggregate({}, merge, merge, depth=3)
    tokenizer = ByteLevelTokenizer(tokenizer_file)
    return {word: len(tokenizer.encode(word)) for word in found}


def count_tokens(
    docs: DataFrame, tokenizer_file: str, table_words: int = 32_768, cached_words: int = 500_000
) -> DataFrame:
    """Bytes and tokens of every document (``doc_id``, ``text``): doc_id, n_bytes, n_tokens.

    ``tokenizer_file`` is a byte-level tokenizer's JSON file, at the same path on
    every machine. Counts are those of the tokenizer library without added special
    tokens; special tokens written in a text count as one. They do not depend on
    ``table_words``, the size of the table sent to all tasks, or ``cached_words``,
    that of each worker's cache.

    A null text is empty and has no tokens; texts of any length are counted whole;
    repeated rows each give a row; other columns are ignored; an empty table gives
    no rows.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, tokenizer_file, table_words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteLevelTokenizer(tokenizer_file)
        lengths = Remembered(lambda word: len(tokenizer.encode(word)), cached_words, table.value)
        for batch in batches:
            texts = batch.column(1)
            tokens = [sum(map(lengths.__getitem__, tokenizer.words(t.as_py().decode("utf-8", "replace")))) for t in texts]
            sizes = pa.compute.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
