"""The corpus pipeline on a small made-up corpus: every stage takes effect, clean documents stay."""

import corpus_pipeline
from farebox.llm.common import stored

# Made-up documents: a near copy, one without letters, a null text and an invented address.
TEXTS = [f"the quick brown fox number {w} jumps over a lazy dog near the {w} river bank" for w in ("one", "two", "red")]
ROWS = [
    (0, TEXTS[0], "en", "a"), (1, TEXTS[0], "en", "b"), (2, TEXTS[1], "en", "b"), (3, "12 34 !!", "en", "a"),
    (4, None, "en", "a"), (5, TEXTS[2] + " write to jo@example.com", "en", None),
]


def test_stages(spark):
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in ROWS], "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), name)
        kept.append({r["doc_id"] for r in docs.collect()})
        if name != "packing":
            assert docs.columns == corpus_pipeline.COLUMNS
        if name == "personal_data":
            assert docs.where("doc_id = 5").first()["text"].endswith("write to <email>")
    assert kept[:3] == [{0, 1, 2, 5}, {0, 2, 5}, {0, 2, 5}]
    assert kept[3] == kept[4] and kept[4]
    assert docs.count() > 0


def test_language_stage_keeps_every_text_with_letters(spark):
    # Made-up texts: "taxi" is as likely in each of the three languages.
    texts = [("taxi", "aa"), ("taxi", "bb"), ("taxi", "cc"), ("12 !", "aa"), (None, "bb")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for labels in (True, False):
        docs = spark.createDataFrame([(i, t, lang if labels else None, "s", 4) for i, (t, lang) in enumerate(texts)], schema)
        kept = corpus_pipeline.identify_language(spark, docs, "").collect()
        assert {r["doc_id"] for r in kept} == {0, 1, 2}
        assert all((r["lang"] != "und") == labels for r in kept)


def test_documents_without_an_id_pass_all_stages(spark):
    # Made-up documents: two copies without an id, one that repeats a document with an id, and an invented address.
    own = "several grey herons wait beside the old harbour wall while jo@example.com feeds them"
    texts = [(7, TEXTS[0]), (None, TEXTS[0]), (None, own), (None, own), (None, "quite another text about cooking rice with saffron")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), name)
        if name != "packing":
            rows = docs.collect()
            assert len(rows) == (5 if name == "language" else 3)
            assert {r["doc_id"] for r in rows} == {7, None}
    assert sum("<email>" in r["text"] for r in rows) == 1
    assert docs.groupBy("doc_id").count().count() == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), name)
    assert docs.count() == 0
