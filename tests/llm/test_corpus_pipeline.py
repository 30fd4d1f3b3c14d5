import re

import corpus_pipeline


def test_one_row_stays_of_each_group_whatever_its_id(spark):
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(40)) for name in ("a", "b", "c", "d"))
    # Made-up rows with missing and repeated ids.
    rows = [(None, first), (None, second), (None, second), (7, third), (7, third), (7, third + " end"), (7, fourth),
            (9, fourth), (None, fourth), (3, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, (r.text or "none").removesuffix(" end")) for r in kept.collect()]
    expected = [(None, first), (None, second), (7, third), (7, fourth), (3, "none"), (None, "none")]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_columns_named_like_working_columns_keep_their_values(spark):
    text = " ".join(f"a{i}" for i in range(40))
    # Made-up rows whose extra columns have the names of keys the work itself needs.
    docs = spark.createDataFrame([(1, text, "x", 5), (2, text, "y", 6), (3, "other", None, None)],
                                 "doc_id long, text string, _ROW string, component_id long")
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, text, "x", 5), (3, "other", None, None)]


def test_texts_are_not_shuffled_to_drop_copies(spark):
    docs = spark.createDataFrame([(i, f"text number {i % 3}") for i in range(9)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.near_duplicates(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"\w+Join", plan)[0] == "BroadcastHashJoin"
        assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
