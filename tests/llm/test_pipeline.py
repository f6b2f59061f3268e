"""The corpus stages one after the other."""

import corpus_pipeline
from downfield.llm.common import table
from tests.conftest import tables_dir


def test_stages_on_tables(spark):
    for name in ("sf0.01", "odd"):
        docs = table(spark, tables_dir(name), "documents").cache()
        columns, counts = docs.columns, [docs.count()]
        for stage, function in corpus_pipeline.STAGES:
            docs = function(spark, docs, tables_dir(name)).cache()
            counts.append(docs.count())
            if stage != "mix":
                assert docs.columns == columns
                assert docs.select("doc_id").distinct().count() == counts[-1]
        assert counts[0] >= counts[1] > counts[2] > counts[3] == counts[4]
        assert counts[1] > 0.9 * counts[0]
        assert docs.where("text is null or mix_words < 1").count() == 0


def test_repeated_rows_and_clashing_columns(spark):
    from downfield.llm.near_duplicates import drop_near_duplicates
    from downfield.llm.source_mixing import mixture
    text = "one two three four five six seven"
    rows = [(2, text, "a"), (1, text, "a"), (1, text, "a"), (None, text, "a"), (3, "", None), (3, "", None)]
    df = spark.createDataFrame([(*r, 5, "x") for r in rows],
                               "doc_id long, text string, source string, key int, doc string")
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(map(str, (r.doc_id for r in left.collect()))) == ["1", "3", "3", "None"]
    assert mixture(df).agg({"mix_words": "sum"}).first()[0] == 28
    assert mixture(df.limit(0)).count() == 0
