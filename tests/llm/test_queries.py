"""Tests for the corpus queries on sample and empty tables, using SQL, reference libraries and held-out rows."""

import hashlib
import zlib
from statistics import fmean

import numpy as np
import pytest
from tokenizers import Tokenizer

from kinsift.__main__ import main
from kinsift.llm import queries, queries_sql
from kinsift.llm.__main__ import JOBS
from tests.llm.corpus import documents, split_words
from tests.llm.test_byte_bpe import RANKS, make_tiktoken_encoding
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.support import assert_same_rows, group_rows, sql

QUERIES = (
    queries.document_copy_groups,
    queries.document_likelihoods,
    queries.document_quality,
    queries.document_token_digests,
    queries.document_token_files,
    queries.document_licenses,
    queries.document_shards,
    queries.document_mixture,
    queries.embedding_neighbors,
)
SQL_BY_QUERY = {
    queries.document_copy_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.embedding_neighbors: queries_sql.EMBEDDING_NEIGHBORS,
}


@pytest.fixture(scope="module")
def result(run_all, sample_source):
    futures = run_all(QUERIES, sample_source)
    return lambda query: sorted(futures[query].result().rows, key=lambda row: row[0])


@pytest.fixture(scope="module")
def docs(sample_source):
    return sql(
        sample_source,
        "SELECT * FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id",
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_exact_query_matches_reference_sql(result, sample_source, query):
    assert_same_rows(result(query), sql(sample_source, SQL_BY_QUERY[query]))


def test_token_digests_match_tiktoken(result, docs):
    encoded = make_tiktoken_encoding(RANKS).encode_ordinary_batch(
        [doc.text for doc in docs]
    )
    assert result(queries.document_token_digests) == [
        (
            doc.doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )
        for doc, ids in zip(docs, encoded)
    ]


def test_token_files_match_reference_tokenizer_in_document_order(result, docs):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    offset = 0
    for doc in docs:
        ids = [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1]
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(packed(ids))))
        offset += len(ids)
    assert result(queries.document_token_files) == expected


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    result, docs
):
    scored = result(queries.document_likelihoods)
    expected = [
        (
            doc.doc_id,
            zlib.crc32(b"%d" % doc.doc_id) % 10 == 0,
            len(split_words(doc.text)) + 1,
        )
        for doc in docs
    ]
    assert [row[:3] for row in scored] == expected
    splits = group_rows(scored, "held_out")
    assert {row.train_tokens for row in scored} == {
        sum(row.n_known for row in splits[False])
    }
    assert fmean(row.base_score < row.score < 0 for row in splits[True]) > 0.85


def test_predicts_quality_for_held_out_documents(result, docs):
    scored = result(queries.document_quality)
    assert [row[:2] for row in scored] == [
        (doc.doc_id, zlib.crc32(b"%d" % doc.doc_id) % 4 == 2) for doc in docs
    ]
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        held_out_rows = [
            row
            for row, doc in zip(scored, docs)
            if row.held_out and doc.quality == label
        ]
        assert fmean(row.predicted == label for row in held_out_rows) >= min_recall


def test_detects_licenses_without_false_positives(result, docs):
    phrases = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU": "GPL-3.0-only",
    }
    for row, doc in zip(result(queries.document_licenses), docs, strict=True):
        granted = {name for phrase, name in phrases.items() if phrase in doc.text}
        reserved = (
            {"LicenseRef-All-Rights-Reserved"}
            if "All rights reserved" in doc.text
            else set()
        )
        assert set(row.licenses.split(",") if row.licenses else []) in (
            granted | reserved,
            granted or reserved,
        )


def test_shards_contain_each_document_exactly_once(result, docs):
    shard_rows = result(queries.document_shards)
    expected = [
        (doc.doc_id, len(doc.text.encode()) + 1, zlib.crc32(doc.text.encode()))
        for doc in docs
    ]
    assert [row[:3] for row in shard_rows] == expected
    assert_shards_balanced_and_contiguous(shard_rows, 16)


def test_mixture_preserves_token_count_and_reduces_source_skew(result, docs):
    before = [
        sum(len(split_words(doc.text)) + 1 for doc in group)
        for group in group_rows(docs, "source").values()
    ]
    after = [
        sum(row.n_tokens for row in group)
        for group in group_rows(result(queries.document_mixture), "source").values()
    ]
    assert sum(after) == pytest.approx(sum(before), rel=0.03) and np.std(
        after
    ) < 0.7 * np.std(before)


def test_empty_tables_return_no_rows(spark, run_all, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    schemas = {
        "labels": "doc_id bigint, quality int",
        "embeddings": "vec_id bigint, embedding array<float>",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert [
        future.result().rows for future in run_all(QUERIES, str(tmp_path)).values()
    ] == [[]] * len(QUERIES)


def test_cli_forwards_options_and_writes_result(
    spark, sample_source, tmp_path, monkeypatch
):
    monkeypatch.setattr("kinsift.__main__.get_session", lambda name: spark)
    main(
        [
            "embedding_neighbors",
            sample_source,
            str(tmp_path),
            "--k",
            "2",
            "--segment-lengths",
            "8",
            "2",
        ],
        JOBS,
    )
    assert {
        row.rank for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {1, 2}
