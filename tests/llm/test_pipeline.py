"""Tests for the corpus pipeline on synthetic cases, and for every corpus query on empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stopline.llm import queries
from stopline.llm.__main__ import main
from stopline.sources.workspace import write_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_docs_df,
    generate_words,
    collect_sorted,
    text,
    with_conflicting_columns,
)

TABLES = ("documents", "labels", "benchmark", "pages")

CLEAN_DOCS = {seed: text(seed, 150) for seed in range(100, 180)}
# Synthetic low-quality documents.
JUNK_DOCS = {seed: "$$$ ".join(generate_words(seed, 150)) for seed in range(200, 240)}
PASSAGE, ITEM = text(1, 60), text(2, 15)
PLANTED_DOCS = {
    300: CLEAN_DOCS[100],
    301: replace_random_words(generate_words(101, 150), 0, 2),
    302: f"{text(302, 90)} {PASSAGE}",
    303: f"{PASSAGE}\n{text(303, 90)}",
    304: f"{text(304, 90)} {ITEM}",
}


def write_corpus(output_dir, sample_dir: str, **rows_by_table: list[dict]) -> str:
    for table_name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table_name, []), schema),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory, sample_dir):
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        sample_dir,
        documents=[
            {
                "doc_id": doc_id,
                "text": doc_text,
                "lang": "xx",
                "source": "test",
                "n_chars": len(doc_text),
            }
            for doc_id, doc_text in (CLEAN_DOCS | JUNK_DOCS | PLANTED_DOCS).items()
        ],
        labels=[
            {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS)}
            for doc_id in CLEAN_DOCS | JUNK_DOCS
            if doc_id % 4
        ],
        benchmark=[{"item_id": 0, "text": ITEM}],
    )


def test_each_stage_removes_only_its_target_cases(spark, planted_dir):
    docs_df = input_df = queries.read_documents(spark, planted_dir)
    expected = CLEAN_DOCS | JUNK_DOCS | PLANTED_DOCS
    stage_changes = [
        (JUNK_DOCS, {}),
        ({300, 301}, {}),
        ((), {303: text(303, 90)}),
        ({304}, {}),
    ]
    for (_, stage), (dropped_ids, rewritten_docs) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        docs_df = write_table(stage(spark, docs_df, planted_dir))
        expected = {
            doc_id: doc_text
            for doc_id, doc_text in expected.items()
            if doc_id not in dropped_ids
        } | rewritten_docs
        assert docs_df.schema == input_df.schema
        expected_rows = [
            (doc_id, doc_text, "xx", "test", len(doc_text))
            for doc_id, doc_text in expected.items()
        ]
        assert collect_sorted(docs_df) == expected_rows


def test_full_pipeline_packs_remaining_documents(spark, planted_dir):
    pieces = corpus_pipeline.run(spark, planted_dir).collect()
    assert sorted(piece.doc_id for piece in pieces) == [*CLEAN_DOCS, 302, 303]
    assert all(len(piece.token_ids) == 4 * piece.length for piece in pieces)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_keeps_clean_documents(
    spark, planted_dir, stage
):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *CLEAN_DOCS.items(),
        *JUNK_DOCS.items(),
        (None, None),
        (100, CLEAN_DOCS[100]),
    ]
    result_df = stage(
        spark, with_conflicting_columns(make_docs_df(spark, docs)), planted_dir
    )
    assert {row.doc_id for row in result_df.collect()} >= CLEAN_DOCS.keys()


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, sample_dir, query):
    assert query(spark, write_corpus(tmp_path, sample_dir)).collect() == []


def test_cli_writes_query_result(spark, planted_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("stopline.llm.__main__.build_session", lambda: spark)
    main(["benchmark_overlap", planted_dir, f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted(output_df.filter("contaminated"), "doc_id", "n_hit") == [
        (304, 15)
    ]
