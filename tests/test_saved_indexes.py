"""Test that later jobs can search saved indexes and update them with new input."""

import pytest

from kinsift.plans import saved_indexes
from kinsift.plans.post_text import keyword_cosine_ranking, post_text_search
from kinsift.plans.vectors import vector_angular_index, vector_graph_search
from tests.odd_rows import POST_TEXTS, TABLES
from tests.support import assert_same_rows, rows, write_source


def test_saved_keyword_search_does_not_require_posts(spark, odd_source, tmp_path):
    expected = rows(keyword_cosine_ranking(spark, odd_source, str(tmp_path / "saved")))
    source = write_source(
        tmp_path, lexicon=TABLES["lexicon"], list_lines=TABLES["list_lines"]
    )
    assert_same_rows(
        rows(
            saved_indexes.search_saved_keywords(spark, source, str(tmp_path / "saved"))
        ),
        expected,
    )


def test_saved_text_search_does_not_rebuild_index(spark, odd_source, tmp_path):
    post_text_search(spark, odd_source, str(tmp_path), searches=[])
    index_files = sorted(tmp_path.rglob("*"))
    matches = rows(
        saved_indexes.search_saved_texts(
            spark, odd_source, str(tmp_path), ["THREE two?", "the", "", "three"]
        )
    )
    assert sorted(matches) == [
        (1, 19, 2, 1, POST_TEXTS[8]),
        (4, 19, 1, 1, POST_TEXTS[8]),
    ]
    assert sorted(tmp_path.rglob("*")) == index_files


@pytest.mark.parametrize("build", [vector_angular_index, vector_graph_search])
def test_saved_vector_search_finds_indexed_vector(spark, odd_source, tmp_path, build):
    build(spark, odd_source, str(tmp_path / "saved"))
    vec_id, vec = TABLES["base_vectors"][-1]
    source = write_source(tmp_path, query_vectors=[(1, vec)])
    neighbors_df = saved_indexes.search_saved_vectors(
        spark, source, str(tmp_path / "saved"), k=1
    )
    assert rows(neighbors_df) == [(1, vec_id, 0.0, 1)]
