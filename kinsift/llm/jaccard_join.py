"""An exact n-gram Jaccard self-join that groups near-duplicates without enumerating all pairs within a group.

1. Identical texts are deduplicated into one node, and texts with too many unique shingles are pruned (`shingles`).
2. The remaining texts are indexed by token-combination prefixes, using exact token frequencies (`prefixes`).
3. For each key, every node is verified against the key's hub, its most central node.
4. For each key that still spans several components, nodes outside the hub's component are verified against all nodes
   of other components. Pairs within a component cannot change connectivity, so skipping them keeps the result exact.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    size,
    struct,
    when,
)

from kinsift.functions.arrays import flatten, get_parent_indices, concat_ranges
from kinsift.functions.hashing import content_hash, seeded_bucket
from kinsift.llm import shingles
from kinsift.llm.batches import lengths_to_offsets, mix64, find_run_starts, segment_sums
from kinsift.llm.components import connected_components
from kinsift.llm.expressions import WORD_PATTERN, null_to_empty
from kinsift.llm.prefixes import JoinParams, generate_prefix_keys
from kinsift.llm.records import to_records, get_record_field_names, restore_columns
from kinsift.operators.joins import skew_join
from kinsift.session import task_count
from kinsift.storage import (
    materialize,
    materialize_parquet,
    materialize_counted,
    materialize_with_metrics,
)

_POSTINGS_SCHEMA = (
    "key bigint, node bigint, size bigint, reach bigint, centrality double"
)


def find_near_duplicate_groups(
    docs: DataFrame, params: JoinParams = JoinParams()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `group_size` for each input row of `doc_id` and `text`.

    Texts are split on ASCII whitespace with A-Z lowercased, and are never truncated. A group is a connected component
    of the similarity graph, and `component_id` is its smallest id. A null, empty or blank text has no shingles and
    forms a singleton group. Duplicate rows and ids count as separate documents. Null ids are skipped when choosing
    `component_id`, so it is null if all ids in the group are. Other columns are ignored, and empty input gives empty
    output.
    """
    doc_keys, texts = _cluster_texts(docs, params)
    groups = materialize(
        texts.groupBy("component").agg(
            F.min("first_id").alias("least"), F.sum("n_docs").alias("n")
        )
    )
    text_groups = texts.join(groups, "component").filter("size > 0")
    return doc_keys.join(text_groups, "key", "left").select(
        "doc_id",
        coalesce("size", lit(0)).alias("n_shingles"),
        coalesce("least", "doc_id").alias("component_id"),
        coalesce("n", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, params: JoinParams = JoinParams()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `find_near_duplicate_groups`, with all its columns.

    Null ids sort last, and ties are broken by the rows' values. Texts without words match nothing and are all kept.
    """
    _, texts = _cluster_texts(docs, params)
    canonical_keys = texts.groupBy("component").agg(
        F.min(struct(isnull("first_id"), "first_id", "key"))["key"].alias("kept")
    )
    has_words = null_to_empty("text").rlike(WORD_PATTERN)
    records = to_records(
        docs.filter(has_words), kept=content_hash("text"), doc_id=col("doc_id")
    )
    first_record = min_by(
        struct(*get_record_field_names(docs)), struct(isnull("doc_id"), "doc_id", "key")
    ).alias("record")
    deduplicated = records.groupBy("kept").agg(first_record).select("kept", "record.*")
    return restore_columns(
        deduplicated.join(canonical_keys, "kept", "left_semi"), docs
    ).union(docs.filter(~has_words))


def find_near_duplicate_pairs(
    docs: DataFrame, params: JoinParams = JoinParams()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts (`text_a`, `text_b`, `jaccard`) and a `doc_id` to `text_id` mapping.

    A text's id is the smallest `doc_id` among its exact duplicates. Rows are handled as in `find_near_duplicate_groups`.
    Prefer that function if only the groups are needed, since the number of pairs can be quadratic in the group size.
    """
    doc_keys, texts, n_tokens = _deduplicate_texts(docs, params)
    sets = texts.filter(size("tokens") > 0)
    postings = _build_shared_postings(sets, n_tokens, params).select(
        "key", "node", "size", "reach"
    )
    pairs = _join_postings(postings, postings, col("other.node") < col("node"), params)
    text_ids = materialize(
        texts.filter("size > 0")
        .select("key", "node")
        .join(_count_duplicates(doc_keys), "key")
    )
    matches = _verify_pairs(pairs, sets, n_tokens, params)
    for side in "ab":
        matches = matches.join(
            text_ids.selectExpr(f"node AS {side}", f"first_id AS id_{side}"), side
        )
    return (
        matches.selectExpr(
            "array_sort(array(id_a, id_b)) AS ids", "jaccard"
        ).selectExpr("ids[0] AS text_a", "ids[1] AS text_b", "jaccard"),
        doc_keys.join(text_ids, "key", "left").select(
            "doc_id", coalesce("first_id", "doc_id").alias("text_id")
        ),
    )


def _deduplicate_texts(
    docs: DataFrame, params: JoinParams
) -> tuple[DataFrame, DataFrame, int]:
    """Return each row's `doc_id` and content hash `key`, followed by the results of `build_distinct_text_sets`."""
    docs = docs.select("doc_id", null_to_empty("text").alias("text"))
    doc_keys, metrics = materialize_with_metrics(
        docs.select(
            "doc_id",
            content_hash("text").alias("key"),
            octet_length("text").alias("length"),
        ),
        n_bytes=F.sum("length"),
    )
    return doc_keys, *shingles.build_distinct_text_sets(
        docs, metrics["n_bytes"], params
    )


def _count_duplicates(doc_keys: DataFrame) -> DataFrame:
    return doc_keys.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_docs")
    )


def _cluster_texts(docs: DataFrame, params: JoinParams) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id` and content hash `key`, and each key's `size`, `first_id`, `n_docs` and `component`."""
    doc_keys, texts, n_tokens = _deduplicate_texts(docs, params)
    components = _cluster_sets(texts.filter(size("tokens") > 0), n_tokens, params)
    labelled = (
        texts.select("key", "size", "node")
        .join(components, "node", "left")
        .join(_count_duplicates(doc_keys), "key")
    )
    return doc_keys, materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )


def _cluster_sets(sets: DataFrame, n_tokens: int, params: JoinParams) -> DataFrame:
    """Return the `component` of every `node` that has at least one match."""
    postings = _build_shared_postings(sets, n_tokens, params)
    is_candidate = params.is_link(
        least("reach", "hub_reach"), col("size"), col("hub_size")
    )
    hub_pairs = postings.filter(is_candidate & (col("node") != col("hub"))).select(
        "hub", "node", "hub_size", "size"
    )
    components = connected_components(
        _verify_pairs(hub_pairs, sets, n_tokens, params).drop("jaccard")
    )

    labelled = postings.select("key", "node", "size", "reach", "hub").join(
        components, "node", "left"
    )
    remaining_pairs = _find_cross_component_pairs(
        labelled.withColumn("component", coalesce("component", "node")), params
    )
    return connected_components(
        components.union(
            _verify_pairs(remaining_pairs, sets, n_tokens, params).drop("jaccard")
        )
    )


def _build_shared_postings(
    sets: DataFrame, n_tokens: int, params: JoinParams
) -> DataFrame:
    """Build the postings that could produce a match, each with the `hub`, `hub_size` and `hub_reach` of its key."""
    n_tasks = task_count(sets.sparkSession, n_tokens, shingles.BLOCK_TOKENS)
    partition_id = (col("block") % n_tasks).cast("int")
    grouped_sets, grouped_counts = (
        df.withColumn("task", partition_id)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "block")
        for df in (sets.drop("key"), shingles.count_shared_tokens(sets, n_tokens))
    )
    postings = materialize_parquet(
        grouped_sets.cogroup(grouped_counts).applyInArrow(
            partial(_index_block, params), _POSTINGS_SCHEMA
        )
    )
    hub_aliases = {"node": "hub", "size": "hub_size", "reach": "hub_reach"}
    key_stats = postings.groupBy("key").agg(
        count("*").alias("n_nodes"),
        F.min("size").alias("least_size"),
        *(
            max_by(column, "centrality").alias(name)
            for column, name in hub_aliases.items()
        ),
    )
    shared_postings = postings.drop("centrality").join(
        materialize_parquet(key_stats.filter("n_nodes > 1")), "key"
    )
    candidates = shared_postings.filter(
        params.is_link(col("reach"), col("size"), col("least_size"))
    )
    return materialize_parquet(candidates.drop("n_nodes", "least_size"))


def _index_block(params: JoinParams, sets: pa.Table, answers: pa.Table) -> pa.Table:
    tokens, offsets = flatten(sets["tokens"])
    tokens = tokens.view(np.uint64)
    nodes = sets["node"].to_numpy()
    sizes = np.diff(offsets)
    frequencies = shingles.look_up_frequencies(tokens, answers)
    parent_indices = get_parent_indices(offsets)
    # The original of many edited copies has the most frequent shingles. The hash is only a tie-breaker.
    centrality = (
        segment_sums(np.log(frequencies), offsets) / sizes
        + mix64(nodes.view(np.uint64)) / 2.0**80
    )

    shared_indices = np.flatnonzero(frequencies > 1)
    shared_indices = shared_indices[
        np.argsort(
            parent_indices[shared_indices] << 32 | frequencies[shared_indices],
            kind="stable",
        )
    ]
    shared_counts = np.bincount(parent_indices[shared_indices], minlength=len(sizes))
    key_batches = [(np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int))]
    key_batches += generate_prefix_keys(
        params,
        tokens[shared_indices],
        frequencies[shared_indices],
        shared_counts,
        sizes,
    )
    set_indices, keys, max_overlaps = map(np.concatenate, zip(*key_batches))
    columns = [
        keys.view(np.int64),
        nodes[set_indices],
        sizes[set_indices],
        max_overlaps,
        centrality[set_indices],
    ]
    return pa.table(columns, ["key", "node", "size", "reach", "centrality"])


def _find_cross_component_pairs(postings: DataFrame, params: JoinParams) -> DataFrame:
    """Return the candidate pairs that share a key but belong to different components, with their set sizes."""
    postings = materialize_parquet(postings)
    hub_component = F.max(when(col("node") == col("hub"), col("component")))
    key_stats = postings.groupBy("key").agg(
        coalesce(hub_component, F.min("component")).alias("main"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    unresolved = materialize(
        postings.join(materialize(key_stats.filter("mixed")), "key").filter(
            "node != hub"
        )
    )
    is_new_pair = (col("component") == col("main")) | (
        col("component") < col("other.component")
    )
    return _join_postings(
        unresolved, unresolved.filter("component != main"), is_new_pair, params
    )


def _join_postings(
    postings: DataFrame,
    other_postings: DataFrame,
    condition: Column,
    params: JoinParams,
) -> DataFrame:
    """Join postings on `key` and return the candidate pairs satisfying `condition`, as two nodes and their sizes.

    `condition` can reference the columns of `other_postings` through the `other` struct.
    """
    other_postings, n_other_postings = materialize_counted(
        other_postings.select("key", struct("*").alias("other"))
    )
    is_candidate = params.is_link(
        least("reach", "other.reach"), col("size"), col("other.size")
    )
    candidates = skew_join(postings, other_postings, "key", n_other_postings).filter(
        condition & is_candidate
    )
    return candidates.select("other.node", "node", "other.size", "size")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, n_tokens: int, params: JoinParams
) -> DataFrame:
    """Verify candidate pairs, given as two nodes and their sizes, and return `a`, `b` and `jaccard` for the matches.

    Pairs are partitioned into a grid whose rows and columns each cover a bounded share of the sets. A set is shuffled
    to a cell only once regardless of how many pairs it has there, and a hub's pairs are spread across a row of cells.
    """
    pairs, metrics = materialize_with_metrics(
        pairs.toDF("a", "b", "size_a", "size_b").distinct(),
        n_tokens=F.sum(col("size_a") + col("size_b")),
    )
    if not metrics["n_tokens"]:
        return pairs.select("a", "b")
    grid_size = math.ceil(n_tokens / shingles.BLOCK_TOKENS)
    n_tasks = task_count(
        sets.sparkSession,
        min(metrics["n_tokens"], 2 * grid_size * n_tokens),
        shingles.BLOCK_TOKENS,
    )
    partition_id = seeded_bucket(
        0, n_tasks, seeded_bucket(1, grid_size, "a"), seeded_bucket(2, grid_size, "b")
    ).cast("int")
    required_nodes = pairs.select(
        partition_id.alias("task"), explode(array("a", "b")).alias("node")
    ).distinct()
    grouped_pairs, grouped_sets = (
        df.repartitionById(n_tasks, "task").groupBy("task")
        for df in (
            pairs.select(partition_id.alias("task"), "a", "b"),
            required_nodes.join(sets.select("node", "tokens"), "node"),
        )
    )
    return grouped_pairs.cogroup(grouped_sets).applyInArrow(
        partial(_verify_grid_cell, params), "a bigint, b bigint, jaccard double"
    )


def _verify_grid_cell(params: JoinParams, pairs: pa.Table, sets: pa.Table) -> pa.Table:
    pairs, sets = pairs.sort_by("a"), sets.sort_by("node")
    tokens, offsets = flatten(sets["tokens"])
    token_codes = pa.array(tokens).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    a, b = (
        np.searchsorted(sets["node"].to_numpy(), pairs[side].to_numpy())
        for side in "ab"
    )
    overlaps = np.empty(len(pairs), np.int64)
    is_in_a = np.zeros(len(tokens), np.int32)
    run_starts = find_run_starts(a)
    for start, end in zip(run_starts, [*run_starts[1:], len(pairs)]):
        a_codes = token_codes[offsets[a[start]] : offsets[a[start] + 1]]
        b_indices = b[start:end]
        is_in_a[a_codes] = 1
        hits = is_in_a.take(
            token_codes.take(concat_ranges(offsets[b_indices], sizes[b_indices]))
        )
        overlaps[start:end] = np.add.reduceat(
            hits, lengths_to_offsets(sizes[b_indices])[:-1]
        )
        is_in_a[a_codes] = 0
    scored = pa.table(
        {
            "a": pairs["a"],
            "b": pairs["b"],
            "jaccard": overlaps / (sizes[a] + sizes[b] - overlaps),
        }
    )
    return scored.filter(params.is_link(overlaps, sizes[a], sizes[b]))
