"""Tests that each pipeline stage processes the previous stage's output. The low-quality documents are synthetic."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_duplicate_groups
from tests.support import assert_same_rows, rows

CLEAN_DOCS = [
    (1_000 + i, generate_text(i, 150), "web" if i % 5 else "books") for i in range(150)
]
LOW_QUALITY_DOCS = [
    (2_000 + i, generate_text(-i, 150).replace(" ", "### "), "web") for i in range(40)
]
DUPLICATE_DOCS = [
    (3_000 + i, apply_random_edits(CLEAN_DOCS[i % 10][1], i, i % 2), "web")
    for i in range(30)
]
LABELS = [(doc[0], 1) for doc in CLEAN_DOCS[::2] + EDGE_CASE_DOCS] + [
    (doc[0], 0) for doc in LOW_QUALITY_DOCS[::2]
]


def run(spark, data_dir, docs, labels):
    input_df = with_conflicting_columns(
        documents(spark, docs), "score", "n_tokens", "epoch"
    )
    input_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [
        input_df,
        *(
            spark.read.parquet(f"{data_dir}/out/{name}")
            for name, _ in corpus_pipeline.STAGES
        ),
    ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return run(
        spark,
        tmp_path_factory.mktemp("pipeline"),
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + EDGE_CASE_DOCS,
        LABELS,
    )


@pytest.fixture(scope="module")
def kept(tables):
    return [[row[:3] for row in rows(df)] for df in tables[1:4]]


def test_all_stages_except_last_preserve_schema(tables):
    assert len({df.schema.simpleString() for df in tables[:4]}) == 1


def test_quality_filter_removes_only_low_quality_documents(kept):
    assert_same_rows(kept[0], CLEAN_DOCS + DUPLICATE_DOCS + EDGE_CASE_DOCS)


def test_deduplication_keeps_first_document_per_group(kept):
    canonical_docs = {
        doc
        for doc, (doc_id, _, component, _) in zip(
            kept[0], brute_force_duplicate_groups(kept[0])
        )
        if doc_id == component
    }
    assert_same_rows(kept[1], canonical_docs)
    assert canonical_docs >= set(CLEAN_DOCS) and not canonical_docs & set(
        DUPLICATE_DOCS
    )


def test_upsamples_small_sources_and_downsamples_large_sources(kept):
    sample_counts = Counter(kept[2])
    assert sample_counts.keys() < set(kept[1]) and 1 < max(sample_counts.values()) <= 4


def test_tokenization_round_trips_every_sampled_text(tables, kept):
    expected = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text, _ in kept[2]
    ]
    encoded = rows(tables[4])
    assert_same_rows([(row.doc_id, row.decoded_sha256) for row in encoded], expected)
    assert all(len(row.token_ids) == 4 * row.n_tokens for row in encoded)


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    assert all(df.isEmpty() for df in run(spark, tmp_path, [], []))
