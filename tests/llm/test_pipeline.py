"""Test that each pipeline stage handles its target documents and leaves the rest unchanged. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
)
from tests.llm.test_tokens import reference_token_ids
from tests.llm.test_toxicity import INSULTS, make_text_with_words

BENCHMARK_ITEM = make_random_text(7000, 30)
# The token is a fake credential used only for testing.
WITH_SECRET, MASKED = (
    f"{make_random_text(7001, 60)} {value} end"
    for value in ("token=madeUpValue123456", "[SECRET]")
)
CLEAN_DOCS = {doc_id: make_text_with_words(doc_id, []) for doc_id in range(1, 121)}
TOXIC_DOCS = {
    doc_id: make_text_with_words(doc_id, INSULTS) for doc_id in range(200, 240)
}
SPECIAL_CASE_DOCS = {
    300: CLEAN_DOCS[1],
    301: replace_random_words(CLEAN_DOCS[2], 0, 1),
    302: f"{make_random_text(7002, 50)} {replace_random_words(BENCHMARK_ITEM, 0, 2)}",
    303: WITH_SECRET,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | SPECIAL_CASE_DOCS
    labelled_ids = [*CLEAN_DOCS, *TOXIC_DOCS][5:-5]
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "n_chars": list(map(len, texts.values())),
        },
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id in TOXIC_DOCS) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_packs_only_clean_and_masked_documents(spark, data_dir):
    packed_rows = (
        corpus_pipeline.run(spark, data_dir).select("doc_id", "length").collect()
    )
    expected = CLEAN_DOCS | {303: MASKED}
    assert sorted(packed_rows) == [
        (doc_id, len(token_ids) + 1)
        for doc_id, token_ids in zip(expected, reference_token_ids(expected.values()))
    ]


def test_masking_updates_character_count(spark, data_dir):
    masked_df = corpus_pipeline.mask_secrets(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert masked_df.filter("doc_id = 303").collect() == [(303, MASKED, len(MASKED))]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_edge_case_rows_and_conflicting_columns(
    spark, data_dir, name, stage
):
    docs_df = documents(spark, make_edge_case_rows()).selectExpr(
        "* except (doc_id)", "doc_id", "1 as document", "2 as row"
    )
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes and result_df.exceptAll(docs_df).isEmpty()
    assert result_df.count() == (
        10 if name == "near_dedup" else len(make_edge_case_rows())
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, []), data_dir).isEmpty()
