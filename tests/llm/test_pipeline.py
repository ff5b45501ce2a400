"""The whole pipeline over a small sample table and over odd rows."""

import corpus_pipeline
from tests.llm.odd_rows import SCHEMA, empty_documents, odd_documents


def test_stages_keep_the_columns_of_documents_and_only_drop_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(data_dir)).cache()
        assert kept.dtypes == docs.dtypes, name
        assert 0 < kept.count() <= docs.count()
        assert kept.select("doc_id").exceptAll(docs.select("doc_id")).count() == 0
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(data_dir))
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_take_odd_and_empty_tables(spark):
    for docs in (odd_documents(spark), empty_documents(spark)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, "").count() <= docs.count()
        packed = corpus_pipeline.pack_sequences(spark, docs, "")  # long texts come in several pieces
        assert packed.filter("piece = 0").count() == docs.count()


def test_rows_without_an_own_id_are_judged_one_by_one(spark, scratch):
    """All texts are made up for the test."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(80))
    near = text("d") + " end"
    rows = [(None, "short"), (None, text("a")), (1, "short"), (1, text("b")), (2, text("c")), (2, text("c")), (None, text("c")), (3, text("d")), (3, near), (None, near + " end")]
    spark.createDataFrame([(i, t, "en", "web", None) for i, t in rows], SCHEMA).repartition(3).write.parquet(f"{scratch}/documents")
    docs, left = spark.read.parquet(f"{scratch}/documents"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, "").write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left.append(sorted([(r.doc_id, r.text) for r in docs.collect()], key=str))
    unlike = [(None, text("a")), (1, text("b")), (2, text("c"))]
    assert left[0] == sorted([r for r in rows if r[1] != "short"], key=str)
    assert left[1] == sorted([*unlike, *rows[7:]], key=str)
    assert len(left[2]) == 4 and set(unlike) < set(left[2])
    assert {i for i, _ in left[2]} == {None, 1, 2, 3}


def test_cleaned_documents_are_written_where_the_caller_says(spark, scratch):
    """The address is made up for the test."""
    text = " ".join(f"word{i}x" for i in range(80)) + " a@b.cd"
    spark.createDataFrame([(1, text, "en", "web", None), (2, "short", "en", "web", None)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    places = corpus_pipeline.run(spark, str(scratch), f"{scratch}/cleaned").collect()
    cleaned = spark.read.parquet(f"{scratch}/cleaned").collect()
    assert [r.doc_id for r in places] == [r.doc_id for r in cleaned] == [1]
    assert cleaned[0].text == text.replace("a@b.cd", "[EMAIL]")
