"""End-to-end pipeline tests on a synthetic corpus. The toxic term is a placeholder word."""

from collections import Counter

import pytest

import corpus_pipeline
from careworth.llm.corpus import read_documents
from careworth.operators.staging import local_table, stage
from tests.llm.documents import EDGE_CASE_ROWS, make_edge_case_df, generate_text, table

CLEAN_DOCS = {doc_id: generate_text(doc_id, 60) for doc_id in range(100, 300)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 30)} grawlix {generate_text(-doc_id, 30)}"
    for doc_id in range(300, 360)
}
DUPLICATE_DOCS = {
    400: generate_text(0, 3000),
    401: generate_text(0, 3000) + " extra",
    402: CLEAN_DOCS[100] + "\n",
}


def write_data_dir(spark, output_dir, texts):
    rows = [(doc_id, text, f"source{doc_id % 4}") for doc_id, text in texts.items()]
    table(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts if doc_id < 350]
    local_table(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_data_dir(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS,
    )


def count_ids_by_stage(spark, df, data_dir):
    """Count each ``doc_id`` after every stage. For packing, count each packed copy once."""
    columns, counts = df.columns, []
    for name, transform in corpus_pipeline.STAGES:
        df = stage(transform(spark, df, data_dir))
        assert name == "packing" or df.columns == columns
        docs_df = df.filter("start = 0") if name == "packing" else df
        counts.append(
            Counter(doc_id for (doc_id,) in docs_df.select("doc_id").collect())
        )
    return counts


def test_each_stage_removes_only_expected_documents(spark, folder):
    non_toxic, exact_deduped, near_deduped, mixed, packed = count_ids_by_stage(
        spark, read_documents(spark, folder), folder
    )
    assert non_toxic == Counter([*CLEAN_DOCS, *DUPLICATE_DOCS])
    assert exact_deduped == non_toxic - Counter([100])
    assert near_deduped == exact_deduped - Counter([401])
    assert set(mixed) < set(near_deduped) and max(mixed.values()) in (2, 3)
    assert packed == mixed


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(spark, folder):
    non_toxic, exact_deduped, near_deduped, mixed, packed = count_ids_by_stage(
        spark, make_edge_case_df(spark), folder
    )
    assert non_toxic == Counter(row[0] for row in EDGE_CASE_ROWS)
    assert exact_deduped == near_deduped == Counter([1, 3, 3, None, 6, 7, 2**62 + 1])
    assert packed == mixed and 6 not in mixed


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, {}))
    assert (
        pieces_df.columns[:3] == ["doc_id", "start", "length"] and pieces_df.isEmpty()
    )
