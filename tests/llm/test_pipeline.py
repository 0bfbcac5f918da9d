import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tablewright.sources.scratch import stored
from tests.llm.corpora import DOC_SCHEMA, generate_text


@pytest.fixture
def corpus(table, tmp_path):
    def write_corpus(docs, labels=(), items=()):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        table(labels, "doc_id bigint, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        table(items, "item_id bigint, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_expected_documents(spark, table, corpus):
    clean = {n: generate_text(n, 100 + 9 * n, line_words=10 + n) for n in range(60)}
    # The low-quality documents and the benchmark item are synthetic.
    low_quality = {
        n: generate_text(n, n).upper().replace(" ", "!!! ") for n in range(100, 120)
    }
    benchmark_item = generate_text("item", 15, line_words=15)
    unique_lines = generate_text("own", 200)
    injected = {
        200: clean[1],
        201: f"{unique_lines}\n{clean[2]}",
        202: clean[30].replace("\n", " ", 9).lower(),
        203: f"{generate_text('host', 200)} {benchmark_item}",
    }
    docs = table((clean | low_quality | injected).items(), DOC_SCHEMA)
    docs = docs.withColumns(
        {
            "source": (col("doc_id") % 3).cast("string"),
            "n_chars": length("text").cast("long"),
        }
    )
    data_dir = corpus(
        docs, [(n, int(n in clean)) for n in clean | low_quality], [(1, benchmark_item)]
    )

    remaining_ids = set(clean | low_quality | injected)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality), {200}, {202}, {203}]
    ):
        input_docs, docs, remaining_ids = (
            docs,
            stored(stage(spark, docs, data_dir), name),
            remaining_ids - removed_ids,
        )
        assert (
            docs.dtypes == input_docs.dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    expected_texts = clean | {201: unique_lines}
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        n: (t, len(t)) for n, t in expected_texts.items()
    }
    n_mixed_words = sum(
        len(row.text.split())
        for row in corpus_pipeline.mix(spark, docs, data_dir).collect()
    )
    assert n_mixed_words == pytest.approx(
        1.5 * sum(len(text.split()) for text in expected_texts.values()), rel=0.15
    )


def test_pipeline_handles_edge_case_rows(spark, odd_docs, corpus):
    mixed = corpus_pipeline.run(spark, corpus(odd_docs))
    assert mixed.columns == [*odd_docs.columns, "copy"]
    assert [
        row.doc_id for row in mixed.filter("copy = 0").orderBy("doc_id").collect()
    ] == [None, 1, 4, 6]
    assert {
        value
        for row in mixed.drop("doc_id", "text", "source", "copy").collect()
        for value in row
    } == {"extra"}


def test_pipeline_handles_empty_corpus(spark, odd_docs, corpus):
    assert corpus_pipeline.run(spark, corpus(odd_docs.limit(0))).collect() == []
