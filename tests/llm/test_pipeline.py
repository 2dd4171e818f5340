import random

import corpus_pipeline
from tests.frames import data_dir


def test_pipeline_keeps_the_columns_and_places_every_row(spark):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*docs.columns, "shard"]
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.where("shard is null").count() == 0


def test_pipeline_on_odd_rows(spark, scratch):
    # Texts made up for the test: nulls in every column, repeated rows, an item of the benchmark, and columns named like the operators' own.
    rng = random.Random(11)

    def prose(n=120):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))

    item, same = prose(30), prose()
    rows = [(i, prose(), "en", "a", None, "x") for i in range(50)]
    rows += [(100, same, None, None, 1, None)] * 3 + [(101, same, "en", "a", 1, None), (None, prose(), None, "b", None, None), (102, None, None, None, None, None)]
    rows += [(103, "", "en", "a", 0, "y"), (104, prose() + " " + item, "en", "a", 0, "y")]
    schema = "doc_id long, text string, lang string, source string, shard int, mix string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/odd/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/empty/documents.parquet")
    for folder in ("odd", "empty"):
        spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{scratch}/{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, f"{scratch}/odd")
    assert sorted(out.columns) == ["doc_id", "lang", "mix", "shard", "source", "text"]
    assert {r["doc_id"] for r in out.collect()} == {*range(50), 100, None}
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
