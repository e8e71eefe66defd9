"""Stages of the corpus pipeline on odd input."""

import corpus_pipeline
from tests.llm.texts import words


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    one, two, three, four = (" ".join(words(seed, 120)) for seed in range(20, 24))
    rows = [
        (5, one, "a"),
        (5, one, "a"),  # equal in all columns
        (5, two, "a"),  # another text under the same id
        (3, two, "b"),
        (None, three, "a"),
        (None, three, "b"),
        (None, one, "c"),
        (7, four, "a"),
        (7, four, "a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.text != three) == sorted([(one, 5), (two, 3), (four, 7)])
    assert [r.doc_id for r in kept if r.text == three] == [None]
    assert len(kept) == 4
