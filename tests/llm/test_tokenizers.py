"""Token counts and alignments against whole-text encoding by the tokenizer libraries."""

import random

import pytest

from farebox.llm import jobs, token_counts
from farebox.llm.jobs import tokenizer_path
from farebox.sources import read_table


def odd_texts() -> list[str | None]:
    """Made-up texts with rare signs, special-token strings, long words and mixed scripts."""
    rng = random.Random(5)
    signs = "ab é▁'1.,\n\t  \x00　漢🙂\U0001e6c0՘s"
    mixed = ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    words = " ".join(rng.choice(["the", "tokens", "won't", "  it's", "2024", "naïve", "\n\n"]) for _ in range(300_000))
    return [None, "", " ", "   x", "</s>a<|endoftext|>b <|endoftext|>", "x" * 50_000, "a\r\nb", words, *mixed]


@pytest.mark.parametrize("table_words", [4, 32_768])
def test_token_counts_equal_whole_encoding(spark, table_words):
    from tokenizers import Tokenizer

    texts = odd_texts()
    docs = spark.createDataFrame([(i % 9, t, "-") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    file = tokenizer_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(file)
    expected = [(i % 9, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)]
    got = token_counts.count_tokens(docs.repartition(3), file, table_words, cached_words=40)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert token_counts.count_tokens(docs.limit(0), file).count() == 0


def test_token_counts_of_the_corpus(spark, odd_root):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = {r["doc_id"]: r for r in jobs.document_token_counts(spark, odd_root).collect()}
    docs = read_table(spark, odd_root, "documents").collect()
    assert len(rows) == len(docs)
    for doc in docs:
        text = doc["text"] or ""
        tokens = len(whole.encode(text, add_special_tokens=False))
        assert tuple(rows[doc["doc_id"]])[1:] == (len(text.encode()), tokens, tokens > 512)
