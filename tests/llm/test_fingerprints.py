"""Test Order MinHash against a reference implementation and check its sensitivity to text changes."""

import random
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import count_distinct

from kinsift.llm.fingerprints import (
    CHARACTER_PATTERN,
    OrderMinHash,
    signature_similarity,
    to_hex,
)
from kinsift.llm.queries import document_fingerprints, read_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows


def compute_signatures(spark, texts, minhash=OrderMinHash()):
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return [
        signature
        for _, signature in sorted(
            rows(df.select("place", minhash.signature("text").alias("s")))
        )
    ]


def compute_match_rates(spark, text, other_texts, minhash=OrderMinHash(n_hashes=512)):
    signature, *other_signatures = compute_signatures(
        spark, [text, *other_texts], minhash
    )
    return [
        sum(a == b for a, b in zip(signature, other)) / len(signature)
        for other in other_signatures
    ]


def select_kmer_tuples(text, minhash):
    """For each permutation, yield the lowest-ranked k-mers in text order. Repeats are ranked separately by occurrence number."""

    def chain_hash(*parts):
        state = 42
        for part in parts:
            state = xxhash.xxh64_intdigest(part, state)
        return state

    tokens = re.findall(minhash.token_pattern, text)
    occurrences = Counter()
    ranked = []
    for start in range(1 - minhash.k, len(tokens)):
        kmer = tuple(tokens[max(start, 0) : start + minhash.k])
        truncated_hash = chain_hash(
            *(struct.pack("<Q", chain_hash(token.encode())) for token in kmer)
        ) & (2**63 - 2**31)
        rank = chain_hash(
            struct.pack("<q", minhash.seed),
            struct.pack("<q", truncated_hash),
            struct.pack("<i", occurrences[kmer]),
        )
        occurrences[kmer] += 1
        ranked.append((rank & (2**63 - 2**31), start, kmer))
    for hash_index in range(minhash.n_hashes):
        offset = (2**63 - 2**31) // minhash.n_hashes * hash_index
        selected = sorted(ranked, key=lambda entry: (entry[0] - offset) % 2**63)[
            : minhash.tuple_length
        ]
        yield tuple(kmer for _, _, kmer in sorted(selected, key=lambda entry: entry[1]))


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(2, 3, 16, CHARACTER_PATTERN, seed=5)]
)
def test_signature_values_match_iff_kmer_tuples_match(spark, scheme):
    original = generate_text(1, 120, ("a", "b"))
    texts = [
        original,
        *(apply_random_edits(original, seed, 3) for seed in range(6)),
        original * 2,
        "a b " * 50,
    ]
    kmer_tuples = [
        kmer_tuple for text in texts for kmer_tuple in select_kmer_tuples(text, scheme)
    ]
    values = [
        value
        for signature in compute_signatures(spark, texts, scheme)
        for value in signature
    ]
    assert (
        len(set(kmer_tuples))
        == len(set(values))
        == len(set(zip(kmer_tuples, values)))
        < len(values)
    )


def test_similarity_decreases_with_edit_count(spark):
    text = generate_text(2, 1_000)
    match_rates = compute_match_rates(
        spark,
        text,
        [
            *(apply_random_edits(text, 0, n_edits) for n_edits in (0, 5, 40, 200)),
            generate_text(3, 1_000),
        ],
    )
    assert (
        match_rates[0] == 1
        and match_rates[-1] == 0
        and match_rates == sorted(set(match_rates), reverse=True)
    )


def test_similarity_depends_on_word_order_and_repetition(spark):
    words = [f"w{index}" for index in range(2_000)]
    variants = [
        words[::-1],
        words[1_000:] + words[:1_000],
        random.Random(0).sample(words, len(words)),
        words * 2,
    ]
    match_rates = compute_match_rates(
        spark,
        " ".join(words),
        [" ".join(variant) for variant in variants],
        OrderMinHash(k=1, n_hashes=512),
    )
    assert match_rates == pytest.approx([0, 0.5, 0.5, 0.25], abs=0.07)


def test_edge_cases_get_full_fingerprints_without_python_udf_or_shuffle(spark):
    signature = OrderMinHash().signature("text")
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "signature"
    ).withColumn("signature", signature)
    result_df = df.select(
        "text",
        to_hex("signature").alias("hex"),
        signature_similarity("signature", "signature").alias("own"),
    )
    actual = rows(result_df)
    assert len(actual) == len(EDGE_CASE_DOCS) and len(set(actual)) == len(
        {text for _, text, _ in EDGE_CASE_DOCS}
    )
    assert all(
        re.fullmatch("[0-9a-f]{512}", row.hex) and row.own == 1 for row in actual
    )
    assert len({row.hex for row in actual if row.text in EDGE_CASE_TEXTS[:3]}) == 1
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    assert documents(spark, []).select(signature).isEmpty()


def test_suffix_of_long_text_affects_signature(spark):
    prefix = generate_text(4, 20_000)
    assert (
        0.3
        < compute_match_rates(
            spark,
            f"{prefix} {generate_text(5, 4_000)}",
            [f"{prefix} {generate_text(6, 4_000)}"],
        )[0]
        < 0.7
    )


def test_identical_documents_share_a_fingerprint(spark, sample_source):
    joined_df = document_fingerprints(spark, sample_source).join(
        read_documents(spark, sample_source), "doc_id"
    )
    distinct_counts = (
        count_distinct("text"),
        count_distinct("text", "fingerprint"),
        count_distinct("fingerprint"),
    )
    n_texts, n_pairs, n_fingerprints = joined_df.agg(*distinct_counts).first()
    assert n_texts == n_pairs and n_fingerprints > 0.95 * n_texts
