"""Every stage of the corpus pipeline on small made-up documents: repeated, null, empty and very long ones, with clashing columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "ntrsl"]
PASSAGE = " ".join(f"item{i}" for i in range(20))


def text(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def documents(spark, rows):
    """Documents with the usual columns and some that operators use names of."""
    df = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                               "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return df.withColumns({"score": F.lit("old"), "node": F.lit(1), "document": F.lit("old"), "n_words": F.lit("old"), "ids": F.lit(0)})


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A corpus folder with labels and benchmark items; every tenth document is toxic and says so."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text(i) + (" vile scum hate you" * 5 if i % 10 == 0 else "")) for i in range(400)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(400)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", PASSAGE), ("b", None), ("b", ""), ("a", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


ODD = [(None, "a text without an id"), (None, None), (900, None), (901, ""), (902, text(902, 150_000))]


def test_texts_are_carried_once(spark):
    docs = documents(spark, ODD)
    packed = corpus_pipeline.packed(docs)
    assert str(packed.schema).count("'text'") == 1
    assert corpus_pipeline.unpacked(packed, docs).columns == docs.columns and kept(corpus_pipeline.unpacked(packed, docs)) == sorted(ODD, key=str)


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = documents(spark, [*ODD, (903, text(1) + " vile scum hate you" * 5), (904, text(904)), (904, text(904))])
    left = corpus_pipeline.drop_toxic(spark, docs.unionByName(odd), folder)
    assert left.columns == docs.columns
    found = kept(left)
    assert {i for i, _ in found if i is not None and i < 400} == {i for i in range(400) if i % 10}
    assert 903 not in {i for i, _ in found} and sum(i == 904 for i, _ in found) == 2 and all(row in found for row in ODD)


def test_one_document_of_each_group_stays(spark, folder):
    one, two = text("one", 200), text("two", 200)
    near = one.rsplit(" ", 3)[0] + " other last words"
    rows = [(1, one), (2, one), (3, near), (4, two), (4, two), (5, text("five")),
            # One id with two texts: one is a near copy of another document, the other stands alone.
            (6, two + " more"), (6, text("six")), *ODD, (None, one)]
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), folder)
    wanted = [(1, one), (4, two), (5, text("five")), (6, text("six")), *ODD, (None, one)]
    assert kept(left) == sorted(wanted, key=str) and left.columns == documents(spark, rows).columns


def test_documents_with_benchmark_passages_go(spark, folder):
    rows = [(1, f"{text(1)} {PASSAGE.upper()}"), (2, text(2)), (2, text(2)), (3, PASSAGE + " " + text(3, 5000)), *ODD]
    left = corpus_pipeline.drop_contaminated(spark, documents(spark, rows), folder)
    # In the third document the passage is far less than a twentieth.
    assert kept(left) == sorted(rows[1:], key=str)


def test_personal_data_is_replaced(spark, folder):
    # Made-up address.
    rows = [(1, "write to jo@example.com today"), (2, text(2)), (2, text(2)), *ODD]
    left = corpus_pipeline.redact_personal_data(spark, documents(spark, rows), folder)
    found = kept(left)
    changed = next(t for i, t in found if i == 1)
    assert "jo@example.com" not in changed and changed.startswith("write to ") and changed.endswith(" today")
    assert [r for r in found if r[0] != 1] == sorted(rows[1:], key=str)
    assert {r.doc_id: r.n_chars for r in left.filter("doc_id = 1").collect()} == {1: len(changed)}


def test_tokens_decode_to_the_text(spark, folder):
    rows = [(1, "Some text, été 12"), (1, "Some text, été 12"), *ODD]
    left = corpus_pipeline.tokenize(spark, documents(spark, rows), folder)
    assert kept(left) == sorted(((i, t or "") for i, t in rows), key=str)
    assert all(r.n_tokens == len(r.ids) for r in left.collect())


def test_stages_follow_each_other_and_take_no_documents(spark, folder, tmp_path):
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert left == {i for i in range(400) if i % 10}
    none = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
