"""Compare each report with its reference SQL on sample documents that include edge cases and duplicates."""

import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyfold.llm import queries, sql
from tests.llm.support import (
    index_documents_by_id,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import assert_same_rows

REPORTS = [
    (queries.quality_report, sql.DOCUMENT_STATISTICS),
    (queries.perplexity_report, sql.UNIGRAM_SCORES),
    (queries.repeated_words_report, sql.REPEATED_WORDS),
    (queries.repeated_bytes_report, sql.REPEATED_BYTES),
    (queries.near_duplicate_report, sql.NEAR_DUPLICATE_GROUPS),
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, small_dir) -> Path:
    sample = pq.read_table(Path(small_dir, "documents.parquet")).to_pydict()
    texts = dict(zip(sample["doc_id"], sample["text"]))
    texts |= {
        doc_id: text
        for doc_id, text in index_documents_by_id(make_edge_case_rows()).items()
        if len(text) < 10_000
    }
    texts |= {
        8000 + n_edits: replace_random_words(make_random_text(1, 200), n_edits, n_edits)
        for n_edits in (0, 2, 9, 30)
    } | {8100: None}
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(Path(small_dir, "labels.parquet")), data_dir / "labels.parquet"
    )
    return data_dir


@pytest.mark.parametrize(
    ("report", "statement"), REPORTS, ids=[report.__name__ for report, _ in REPORTS]
)
def test_report_matches_reference_sql(spark, corpus_dir, report, statement):
    documents = pq.read_table(corpus_dir / "documents.parquet")
    training_mask = [
        zlib.crc32(b"%d" % doc_id) % 5 != 1
        for doc_id in documents["doc_id"].to_pylist()
    ]
    with duckdb.connect() as connection:
        connection.register("documents", documents).register(
            "training", documents.filter(training_mask)
        )
        expected = connection.sql(statement).to_arrow_table()
    actual = report(spark, str(corpus_dir)).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
