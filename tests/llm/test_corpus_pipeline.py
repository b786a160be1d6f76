"""Each stage of the corpus pipeline keeps the table's columns and decides as it should."""

from pyspark.sql import functions as F

import corpus_pipeline
from pushyield.llm import queries

FINE = "The committee met on Tuesday to discuss the budget, and agreed on most of it. Number {} was left for later."


def _corpus(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, copies string")


def test_rejected_documents_go_and_the_others_keep_their_columns(spark, folder):
    """Also columns that are named like the classifier's results."""
    docs = queries.table(spark, folder, "documents").withColumns({"score": F.lit(-7), "predicted": F.col("n_chars")})
    left = corpus_pipeline.keep_good(spark, docs, folder)
    assert left.columns == docs.columns and 0 < left.count() < docs.count()
    assert left.exceptAll(docs).isEmpty()


def test_one_of_each_group_of_near_copies_stays(spark):
    long = " ".join(f"word{i}" for i in range(200))
    docs = _corpus(spark, [(3, long, "en", "a", 1, "x"), (5, long + " end", None, "b", 1, None), (7, None, None, None, None, None), (8, "", "en", "a", 0, "x")])
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [3, 7, 8]


def test_near_copies_among_rows_that_share_an_id(spark):
    long, other = (" ".join(f"{w}{i}" for i in range(200)) for w in ("word", "other"))
    texts = [(3, long), (5, long + " end"), (5, other), (6, FINE), (6, FINE), (None, long), (None, "a text of its own")]
    docs = _corpus(spark, [(i, text, "en", "a", 1, "x") for i, text in texts])
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in left} == {(3, long), (5, other), (6, FINE), (None, "a text of its own")} and len(left) == 4


def test_rows_with_one_id_or_none_enter_the_mix_equally_often(spark):
    rows = [(i, FINE.format(i), "en", "ab"[i % 2], 100, "x") for i in range(40)]
    docs = _corpus(spark, [*rows, rows[0], rows[1], (None, FINE.format("none"), "en", "a", 100, "x")])
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(n <= (4 if i in (0, 1) else 2) for i, n in taken.items())
    assert corpus_pipeline.mix_to_targets(spark, docs.limit(0), "").count() == 0


def test_personal_data_is_masked_and_lengths_follow(spark):
    # the address is made up for the test
    docs = _corpus(spark, [(1, "write to a.b@example.org", "en", "a", 24, None), (2, None, None, None, None, None)])
    rows = {r["doc_id"]: r for r in corpus_pipeline.mask_private(spark, docs, "").collect()}
    assert rows[1]["text"] == "write to [EMAIL]" and rows[1]["n_chars"] == 16 and rows[2]["text"] is None


def test_whole_pipeline_encodes_what_is_left(spark, folder):
    documents = queries.table(spark, folder, "documents")
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() <= 2 * documents.count() and "text" not in result.columns
    assert result.join(documents, "doc_id", "left_anti").where("doc_id is not null").isEmpty()
