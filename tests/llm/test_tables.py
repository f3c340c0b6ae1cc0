"""Conversations, pages and vectors: exact round trips and brute-force comparisons."""

import hashlib
import tempfile

import numpy as np
import pytest

from farebox.llm import chat, embedding_dedup, hash_forest, warc
from farebox.llm.jobs import tokenizer_path


@pytest.mark.parametrize("part_chars", [10, 4_000_000])
def test_chat_round_trip_and_loss_mask(spark, part_chars):
    # Made-up turns that imitate markers, end in half of one, or hold characters of several tokens.
    turns = [
        (1, 1, "assistant", "  two  <|end|><\\|text|> <", "x"), (1, 0, "user", "<|turn|>assistant<|text|>hi", "x"),
        (1, 2, "user", None, "x"), (1, 3, "assistant", "", "x"), (1, 4, "assistant", "🙂é漢\n", "x"),
        (2, None, None, "<|endoftext|>", "x"), (2, 0, "assistant", "same", "x"), (2, 0, "assistant", "same", "x"),
        (None, 0, "user", "no id", "x"), (None, 1, "assistant", "none", "x"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part string")
    formatted = chat.format_conversations(rows, tokenizer_path("byte_bpe_50k.json"), part_chars=part_chars)
    digests = chat.conversation_digests(formatted).collect()
    assert {r["conv_id"] for r in digests} == {1, 2, None} and len(digests) == 3
    for got in digests:
        own = sorted((t for t in turns if t[0] == got["conv_id"]), key=lambda t: -1 if t[1] is None else t[1])
        said = "".join(t[3] or "" for t in own if t[2] == "assistant")
        every = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        assert (got["n_turns"], got["loss_chars"]) == (len(own), len(said))
        assert got["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got["turns_sha256"] == hashlib.sha256(every.encode()).hexdigest()
    assert chat.format_conversations(rows.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_archives_store_equal_payloads_once(spark):
    html = ["<p>é</p>", None, "<p>é</p>", "", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n", "<p>é</p>"]
    pages = spark.createDataFrame([(9 - i, None if i == 4 else f"http://x/{i}\r\n", h, "-") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    path = tempfile.mkdtemp(prefix="farebox-warc-") + "/archives"
    warc.write_archives(pages, path, date="2024-01-01T00:00:00Z", records_per_file=2)
    records = warc.read_archives(spark, path)
    assert all(r["digest_matches"] for r in records.where("record_type = 'response'").collect())
    got = {r["page_id"]: tuple(r)[1:] for r in warc.with_payloads(records).collect()}
    sizes = {9 - i: len((h or "").encode()) for i, h in enumerate(html)}
    assert {k: v[0] for k, v in got.items()} == sizes
    assert {k: v[3] for k, v in got.items()} == {9: 4, 8: 6, 7: 4, 6: None, 5: None, 4: None}
    assert {k: v[2] for k, v in got.items() if v[3] is None} == {6: "response", 5: "response", 4: "response"}


def test_pages_without_an_id_are_archived(spark):
    rows = [(None, "a"), (3, "a"), (None, "b"), (None, "b"), (5, "c"), (5, "c")]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string")
    for table in (pages, pages.limit(0)):
        path = tempfile.mkdtemp(prefix="farebox-warc-") + "/archives"
        warc.write_archives(table, path)
        records = warc.read_archives(spark, path)
        if table is pages:
            assert records.select("record_id").distinct().count() == 5
            assert records.where("(record_type = 'revisit') = isnull(refers_to_record)").count() == 0
            got = [(r["page_id"], r["record_type"], r["refers_to"]) for r in warc.with_payloads(records).collect()]
            lone = [(None, "response", None)] * 2
            assert sorted(got, key=str) == sorted([*lone, (None, "revisit", 3), (3, "response", None), *[(5, "response", None)] * 2], key=str)
        else:
            assert warc.with_payloads(records).count() == 0


def test_repeated_vectors_and_vectors_without_an_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (None, [1.0, 0.0]), (None, None), (4, None), (4, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in embedding_dedup.near_duplicate_vectors(table).collect()]
    linked = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]
    assert sorted(got, key=str) == sorted([*linked, *[(4, 0, 4, True)] * 2, *[(None, 0, None, True)] * 2], key=str)
    near = hash_forest.nearest_neighbours(table, table.where("vec_id = 1 or vec_id is null"), k=5, candidate_share=1.0)
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in near.orderBy("rank").collect()] == [(1, 1, 2, 2.0), (1, 2, 3, 0.0)]


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "-") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, id string")


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    rows = [*(centres[i % 12] + rng.standard_normal(16) * 0.12 * (i % 4) for i in range(400))]
    rows += [rows[0], rows[0] * 3, None, np.zeros(16), [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    table = vectors(spark, rows)
    got = sorted(embedding_dedup.near_duplicate_vectors(table, homes_per_block=40).collect())
    unit = np.array(rows[:402], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    assert [r["n_links"] for r in got] == [*near.sum(axis=1).tolist(), 0, 0, 0, 0, 0]
    group = np.arange(402)
    for _ in range(402):
        group = np.minimum(group, np.where(near, group, 402).min(axis=1))
    assert [r["component_id"] for r in got] == [*group.tolist(), *range(402, 407)]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_forest_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    data = data.astype(np.float32).astype(float)
    table = vectors(spark, [*data, None, np.zeros(24)])
    queries = table.where("vec_id % 20 = 0")
    rows = hash_forest.nearest_neighbours(table, queries, k=10, vectors_per_block=400).collect()
    hits = 0
    for q in range(0, 1500, 20):
        scores = data @ data[q]
        scores[q] = -np.inf
        got = sorted((r for r in rows if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["score"] for r in got] == pytest.approx([scores[r["vec_id"]] for r in got])
        assert [r["rank"] for r in got] == list(range(1, 11)) and [r["score"] for r in got] == sorted((r["score"] for r in got), reverse=True)
        hits += len({r["vec_id"] for r in got} & set(np.argsort(-scores)[:10].tolist()))
    assert hits / (75 * 10) >= 0.9
    assert hash_forest.nearest_neighbours(table.limit(0), queries).count() == 0
    # Fewer vectors than wanted: all of them; ties go to the smaller id.
    few = vectors(spark, [[1, 0], [1, 0], [1, 0]])
    assert [tuple(r)[:3] for r in sorted(hash_forest.nearest_neighbours(few, few).collect())][:2] == [(0, 1, 1), (0, 2, 2)]
