"""End-to-end and edge-case tests for the corpus pipeline."""

import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from wardlake.llm import queries
from wardlake.llm.corpus import read_table, store
from wardlake.session import run_concurrently

FOOTER, ITEM = prose(-1, 12), prose(-2, 24)
CLEAN_DOCS = {doc_id: prose(doc_id, 48 + doc_id) for doc_id in range(10, 50)}
DIRTY_DOCS = {
    100: prose(100).replace(" ", "### "),
    101: None,
    102: f"{prose(102)}\n{FOOTER}",
    103: f"{prose(103)}\n{FOOTER}",
    104: CLEAN_DOCS[40].replace(". ", ".\n", 2),
    105: f"{prose(105)} {ITEM}",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    low_quality_docs = {
        doc_id + 200: text.replace(" ", "$$$ ") for doc_id, text in CLEAN_DOCS.items()
    }
    docs = create_documents_df(
        spark, (CLEAN_DOCS | DIRTY_DOCS | low_quality_docs).items()
    ).withColumn("n_chars", length("text").cast("long"))
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | low_quality_docs
    ]
    with_conflicting_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, [(1, ITEM)], item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_tokenizes_clean_documents(spark, corpus):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    expected = []
    for doc_id, text in (CLEAN_DOCS | {102: DIRTY_DOCS[102], 103: prose(103)}).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append((doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
    assert_same_rows(
        corpus_pipeline.run(spark, corpus).drop("decoded_sha256"), expected
    )


def test_stages_handle_edge_case_rows_and_preserve_schema_until_encoding(spark, corpus):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(60)),
        (70, prose(70)),
        (70, prose(70)),
    ]
    docs = store(
        with_conflicting_columns(
            create_documents_df(spark, rows).withColumn(
                "n_chars", length("text").cast("long")
            )
        )
    )
    stage_outputs = run_concurrently(
        spark,
        lambda stage: store(stage[1](spark, docs, corpus)),
        corpus_pipeline.STAGES,
    )
    assert [df.count() for df in stage_outputs] == [3, 13, 10, 13, 13]
    for df in stage_outputs[:-1]:
        assert df.dtypes == docs.dtypes
        assert df.filter("NOT n_chars <=> length(text)").isEmpty()
