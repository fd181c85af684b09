"""Test the Jaccard join, prefix filtering and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kinsift.llm import components, shingles
from kinsift.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_pairs
from kinsift.llm.prefixes import JoinParams, generate_prefix_keys
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, rows


def shingle_set(text, n_words=5):
    words = split_words(text)
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def find_connected_components(n_nodes, edges):
    groups = [{node} for node in range(n_nodes)]
    for a, b in edges:
        merged = groups[a] | groups[b]
        for node in merged:
            groups[node] = merged
    return groups


def brute_force_duplicate_groups(docs, params=JoinParams()):
    sets = [shingle_set(text, params.shingle_words) for _, text, _ in docs]
    pairs = combinations(
        (index for index, doc_shingles in enumerate(sets) if doc_shingles), 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if params.is_link(len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
    ]
    return [
        (
            doc[0],
            len(doc_shingles),
            min({docs[index][0] for index in group} - {None}, default=None),
            len(group),
        )
        for doc, doc_shingles, group in zip(
            docs, sets, find_connected_components(len(docs), edges)
        )
    ]


def make_numbered_words(start, end):
    return " ".join(f"w{index}" for index in range(start, end))


def make_adversarial_docs():
    """Build near-duplicate clusters with and without their original, a shared passage, a long chain and threshold pairs."""
    passage = generate_text("passage", 60)
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(size, size), seed, seed % 4)
        for size in (6, 12, 30, 90, 300)
        for seed in range(12)
    ]
    texts += [
        apply_random_edits(generate_text("orphans", 100), seed, 2) for seed in range(60)
    ]
    texts += [f"{generate_text(seed, seed % 25)} {passage}" for seed in range(40)]
    texts += [make_numbered_words(5 * step, 5 * step + 54) for step in range(40)]
    texts += [make_numbered_words(1_000, 1_000 + n_words) for n_words in (104, 84)]
    texts += [make_numbered_words(2_000, 2_000 + n_words) for n_words in (104, 83)]
    texts += [generate_text("copied", 20)] * 100
    rng.shuffle(texts)
    return [
        (1_000 + index, text, "web") for index, text in enumerate(texts)
    ] + EDGE_CASE_DOCS


def test_hashed_shingle_overlaps_match_exact_overlaps():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "A B C D E f",
        "b a c d e",
        "a b c d e a b c d e",
    ]
    tokens, offsets = shingles.build_shingle_sets(pa.array(texts), 5)
    hashed = [set(tokens[start:end]) for start, end in zip(offsets, offsets[1:])]
    exact = list(map(shingle_set, texts))
    assert np.diff(offsets).tolist() == list(map(len, exact))
    assert [len(a & b) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(exact, 2)
    ]


def keys_of(sets, params):
    token_counts = Counter(token for token_set in sets for token in token_set)
    sorted_sets = [
        sorted(
            (token_counts[token], token)
            for token in token_set
            if token_counts[token] > 1
        )
        for token_set in sets
    ]
    frequencies, tokens = (
        np.array(column, np.uint64)
        for column in zip(*(entry for entries in sorted_sets for entry in entries))
    )
    lengths, sizes = (
        np.array(list(map(len, collection))) for collection in (sorted_sets, sets)
    )
    keys = [{} for _ in sets]
    for key_batch in generate_prefix_keys(params, tokens, frequencies, lengths, sizes):
        for set_index, key, max_overlap in zip(*key_batch):
            assert keys[set_index].setdefault(key, max_overlap) == max_overlap
    return keys


@pytest.mark.parametrize("percent", [30, 50, 80, 95, 100])
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (5, 12), (2, 6, 12)])
def test_similar_sets_share_a_prefix_key_with_sufficient_overlap_bound(
    percent, class_limits
):
    rng = random.Random(percent)
    params = JoinParams(5, percent, class_limits)
    sets = []
    for size in (1, 2, 3, 4, 5, 8, 9, 16, 18, 33, 70, 130):
        base_tokens = [rng.getrandbits(64) for _ in range(size)]
        for keep_prob in (1, 1, 0.97, 0.9, 0.9, 0.9, 0.8, 0.8, 0.6, 0.4) * 2:
            added_tokens = {
                rng.getrandbits(64)
                for _ in range(int(size * (1 - keep_prob) * rng.random()))
            }
            sets.append(
                {token for token in base_tokens if rng.random() < keep_prob}
                | added_tokens
                or {base_tokens[0]}
            )
    for (a, a_keys), (b, b_keys) in combinations(zip(sets, keys_of(sets, params)), 2):
        if params.is_link(len(a & b), len(a), len(b)):
            assert max(
                min(a_keys[key], b_keys[key]) for key in a_keys.keys() & b_keys.keys()
            ) >= len(a & b)


def test_composite_keys_yield_fewer_candidate_pairs_than_single_tokens():
    rng = random.Random(1)
    universe = [rng.getrandbits(64) for _ in range(2_000)]
    sets = [set(rng.sample(universe, 40)) for _ in range(1_000)]
    keys_per_config = (
        keys_of(sets, JoinParams(class_limits=limits)) for limits in ((), (1,))
    )
    single_counts, composite_counts = (
        Counter(key for set_keys in keys for key in set_keys)
        for keys in keys_per_config
    )
    assert 5 * sum(n * (n - 1) for n in composite_counts.values()) < sum(
        n * (n - 1) for n in single_counts.values()
    )


def test_each_near_duplicate_pair_of_distinct_texts_is_returned_once(spark):
    docs = [
        doc
        for doc in make_adversarial_docs()
        if doc not in EDGE_CASE_DOCS[len(EDGE_CASE_TEXTS) :]
    ]
    min_id_by_text = {
        text or "": doc_id for doc_id, text, _ in sorted(docs, reverse=True)
    }
    sets = sorted(
        (doc_id, shingle_set(text))
        for text, doc_id in min_id_by_text.items()
        if split_words(text)
    )
    scored_pairs = (
        (a, b, len(x & y) / len(x | y)) for (a, x), (b, y) in combinations(sets, 2)
    )
    pairs_df, members_df = find_near_duplicate_pairs(documents(spark, docs))
    assert_same_rows(rows(pairs_df), [pair for pair in scored_pairs if pair[2] >= 0.8])
    assert_same_rows(
        rows(members_df),
        [
            (doc_id, min_id_by_text[text] if split_words(text) else doc_id)
            for doc_id, text, _ in docs
        ],
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = make_adversarial_docs()
    df = with_conflicting_columns(documents(spark, docs), "kept")
    deduplicated_df = drop_near_duplicates(df)
    expected_docs = {
        doc
        for doc, (doc_id, _, component, _) in zip(
            docs, brute_force_duplicate_groups(docs)
        )
        if doc_id == component
    }
    assert deduplicated_df.schema.simpleString() == df.schema.simpleString()
    assert_same_rows(
        [row[:4] for row in rows(deduplicated_df)],
        [(*doc, "extra") for doc in expected_docs],
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LOCAL_EDGES", 40)
    rng = random.Random(2)
    nodes = rng.sample(range(300), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], leaf) for leaf in nodes[62:200]),
        (nodes[0], nodes[0]),
    ]
    edges += [tuple(rng.sample(nodes[200:], 2)) for _ in range(50)]
    rng.shuffle(edges)
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert dict(rows(components_df)) == {
        node: min(group)
        for node, group in enumerate(find_connected_components(300, edges))
        if len(group) > 1
    }
