"""Stages that drop or repeat documents, on rows whose id is missing, repeated or shared."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitwall.llm.exact_dedup import drop_exact_duplicates
from pitwall.llm.mixing import mix, mixed_documents
from pitwall.llm.row_choice import take_rows
from pitwall.llm.simhash_dedup import drop_near_duplicates

SHARED, OTHER, TWICE, NAMELESS = "a b c d", "wholly different words here", "delivered two times", "no id at all"
ROWS = [(5, SHARED, "s"), (9, "A b c D", "s"), (5, OTHER, "s"), (7, TWICE, "t"), (7, TWICE, "t"),
        (None, NAMELESS, None), (None, SHARED, None), (3, None, "t"), (2, "", "t")]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumn("copies", F.lit("x"))


def contents(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_exact_dedup_decides_text_by_text(docs):
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert contents(kept) == Counter([(9, "A b c D"), (5, OTHER), (7, TWICE), (None, NAMELESS), (3, None)])


def test_near_dedup_decides_text_by_text(docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert contents(kept) == Counter([(5, SHARED), (5, OTHER), (7, TWICE), (None, NAMELESS), (2, "")])


def test_mix_holds_every_copy_that_its_report_states(docs):
    expected = Counter()
    for row in mix(docs).collect():
        expected[row["doc_id"], row["source"], row["size"]] += row["copies"]
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = Counter((r["doc_id"], r["source"], len((r["text"] or "").split())) for r in mixed.collect())
    assert found == +expected and any(key[0] is None for key in found)


def test_rows_are_taken_as_often_as_decided(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, "d")], "doc_id long, text string")
    decisions = spark.createDataFrame([(1, "a", 3, 2), (None, "c", 2, 1), (2, "d", 0, 1)],
                                      "doc_id long, row_key string, copies long, n_rows long")
    assert contents(take_rows(docs, decisions, F.col("text"))) == {(1, "a"): 3, (1, "b"): 1, (None, "c"): 2}
    assert take_rows(docs.limit(0), decisions, F.col("text")).count() == 0


def test_columns_of_any_name_come_back_unchanged(spark):
    docs = spark.createDataFrame([(i, f"text {i % 6}", "s") for i in range(12)], "doc_id long, text string, source string")
    for name in ("_key", "_id", "id", "key", "row", "both", "row_hash", "decided", "n_rows", "_bucket", "_bitmap", "found_id"):
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    for stage in (drop_exact_duplicates, drop_near_duplicates, mixed_documents):
        kept = stage(docs)
        assert kept.columns == docs.columns
        for row in kept.collect():
            assert all(row[name] == f"{name}{row['doc_id']}" for name in docs.columns[3:])


def test_pipeline_from_documents_to_tokens(spark, tmp_path):
    import corpus_pipeline

    words = ["the", "river", "and", "over", "nation", "there", "which", "another", "word", "house", "under", "light"]
    texts = [" ".join(words[(i * k + k) % 12] for k in range(1, 40)) + f" number {i} {i * i}" for i in range(60)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts + texts[:20] + ["", "12 34"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert tokens and all(r["decodes"] and r["n_tokens"] > 0 for r in tokens)
    ids = {r["doc_id"] for r in tokens}
    assert ids <= set(range(20, 80))    # the later row of two equal texts stays, and texts without letters go
