from collections import Counter

import corpus_pipeline
from tests.llm.corpus import generate_random_text, create_dirty_documents
from usagemill.llm.documents import stored


def write_benchmark(spark, folder, benchmark_text: str) -> None:
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(str(folder / "benchmark.parquet"))


def test_pipeline_applies_every_stage(spark, rng, tmp_path):
    alphabets = {"aa": "abcdefgh", "bb": "qrstuvwx"}
    benchmark_text = generate_random_text(rng, 20, "abcdefgh")
    clean_rows = [
        (generate_random_text(rng, 100, alphabets[lang]), lang, lang)
        for lang in ["aa", "bb"] * 20
    ]
    rejected_texts = [
        None,
        "1234 5678",
        clean_rows[0][0],
        f"{clean_rows[2][0]} abc",
        f"{clean_rows[4][0][:99]} {benchmark_text}",
    ]
    rows = [
        (i, *row)
        for i, row in enumerate(
            clean_rows + [(text, "aa", "aa") for text in rejected_texts]
        )
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    docs.coalesce(2).write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(spark, tmp_path, benchmark_text)

    result = corpus_pipeline.run(spark, str(tmp_path))

    rows = result.collect()
    assert result.columns == [*docs.columns, "size", "shard", "slot"]
    assert Counter(row.doc_id for row in rows) == {
        i: 1 if i % 2 else 2 for i in range(40)
    }
    assert len({(row.shard, row.slot) for row in rows}) == 60
    assert len({(row.shard, row.doc_id) for row in rows}) == 40


def test_stages_handle_dirty_rows_and_preserve_conflicting_columns(
    spark, rng, tmp_path
):
    write_benchmark(spark, tmp_path, "nothing that occurs")
    docs = create_dirty_documents(
        spark,
        generate_random_text(rng, 30),
        "score",
        "kept",
        "n_words",
        "taken",
        "draw",
    )
    input_columns = docs.columns

    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = stored(stage(spark, docs, str(tmp_path)), name)

    assert {(row.doc_id, row.score, row.taken) for row in docs.collect()} == {
        (None, "mine", "mine"),
        (1, "mine", "mine"),
    }


def test_empty_corpus_returns_no_rows(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(spark, tmp_path, "an item")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
