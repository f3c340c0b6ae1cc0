"""Language identification that scores words first and backs off to shorter n-grams.

A known word scores by its log frequency in each language. An unseen word scores
by its longest character n-grams that are known, falling back to shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")


class LogFrequencies:
    """Log frequency of every counted item in each language, from rows of item, lang, n."""

    def __init__(self, counts: DataFrame, languages: list[str], smoothing: float = 0.5):
        table = counts.toArrow()
        items = table.column(0).combine_chunks().dictionary_encode()
        if isinstance(items, pa.ChunkedArray):
            items = items.combine_chunks()
        self.rows = {item: i for i, item in enumerate(items.dictionary.to_pylist())}
        sums = np.full((len(self.rows), len(languages)), smoothing)
        at = {lang: i for i, lang in enumerate(languages)}
        langs = np.fromiter(map(at.__getitem__, table.column(1).to_pylist()), dtype=np.int64, count=len(table))
        np.add.at(sums, (items.indices.to_numpy(), langs), table.column(2).to_numpy())
        self.logs = np.log(sums / sums.sum(axis=0)).astype(np.float32)


@dataclass
class LanguageModel:
    """What is known of each language: its words, and n-grams of words written as ``<word>``."""

    languages: list[str]
    words: LogFrequencies | None = None
    grams: LogFrequencies | None = None
    longest: int = 4

    def score_word(self, word: str) -> np.ndarray:
        if (known := self.words.rows.get(word)) is not None:
            return self.words.logs[known]
        marked = f"<{word}>"
        for n in range(min(self.longest, len(marked)), 0, -1):
            parts = (self.grams.rows.get(marked[i : i + n]) for i in range(len(marked) - n + 1))
            if found := [row for row in parts if row is not None]:
                return self.grams.logs[found].mean(axis=0)
        return np.zeros(len(self.languages))


def _gram_at(n: int):
    return lambda i: F.substring(F.col("marked"), i, F.lit(n))


def train(
    labelled: DataFrame, docs_per_language: int = 2000, longest: int = 4
) -> LanguageModel:
    """Learn from about ``docs_per_language`` rows (``doc_id``, ``text``, ``lang``) of each language.

    The sample is chosen by a hash of the id, so it is the same on every run. The
    driver holds all its words and their n-grams, so the sample bounds the model. Rows
    without text or language are left out.
    """
    rows = labelled.where("text is not null and lang is not null").select(
        F.pmod(F.xxhash64(F.lit("train"), F.col("doc_id")), F.lit(2**30)).alias("place"), "text", "lang"
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([])
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n) * 2**30)])
    sample = rows.where(F.col("place") <= limits[F.col("lang")])
    words = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("word", "lang")
        .agg(F.count("*").alias("n"))
        .persist()
    )
    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    grams = [
        F.when(
            F.length("marked") >= n,
            F.transform(F.sequence(F.lit(1), F.length("marked") - n + 1), _gram_at(n)),
        ).otherwise(F.array().cast("array<string>"))
        for n in range(1, longest + 1)
    ]
    counted = (
        words.withColumn("marked", marked)
        .select("lang", "n", F.explode(F.concat(*grams)).alias("gram"))
        .groupBy("gram", "lang")
        .agg(F.sum("n").alias("n"))
    )
    model = LanguageModel(
        languages,
        LogFrequencies(words.select("word", "lang", "n"), languages),
        LogFrequencies(counted.select("gram", "lang", "n"), languages),
        longest,
    )
    words.unpersist()
    return model


class WordScores(dict):
    """Row numbers of scored words in a matrix that grows, remembered up to a bound."""

    def __init__(self, model: LanguageModel, max_words: int = 400_000):
        super().__init__()
        self.model, self.max_words = model, max_words
        self.matrix = np.zeros((4096, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.matrix):
            self.matrix = np.concatenate((self.matrix, np.zeros_like(self.matrix)))
        self.matrix[row] = self.model.score_word(word)
        self[word] = row
        return row

    def total(self, words: list[str]) -> np.ndarray:
        if len(self) > self.max_words:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        return self.matrix[rows].sum(axis=0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, judging by the whole of ``text`` alone.

    The score is the language's share of the likelihood, from 0 to 1. A text that
    is null or has no letter is ``und`` with score 0, as is everything under a
    model that learned nothing. Columns named lang_pred or score are replaced;
    all others stay.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    text_at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, scores = shared.value.languages, WordScores(shared.value)
        for batch in batches:
            found = []
            for text in batch.column(text_at):
                words = LETTERS.findall((text.as_py() or "").lower()) if languages else []
                if not words:
                    found.append((UNDETERMINED, 0.0))
                    continue
                total = scores.total(words)
                best = int(total.argmax())
                found.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
            names, values = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(values, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    return kept.mapInArrow(run, schema)
