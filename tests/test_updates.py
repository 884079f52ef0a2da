"""Tests that stored tables stay consistent under repeated, out-of-order and interrupted updates."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators.index import TextIndex, append_documents, upsert_documents
from reelrank.plans import indexing, ratings, ratings_sql
from reelrank.plans.build import Build
from reelrank.sources.store import NotBuiltError, Store
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    explain_plan,
    run_sql,
    fetch_sql_row,
    stopped_at,
    write_tables,
)


def assert_same_index(actual_store, expected_store):
    for table_name in ("postings", "terms", "corpus"):
        assert_same_rows(actual_store.read(table_name), expected_store.read(table_name))
    assert_same_rows(
        *(
            store.read("documents").drop("revision")
            for store in (actual_store, expected_store)
        )
    )


def test_interrupted_index_build_is_not_visible_and_completed_build_is_reused(
    spark, awkward, tmp_path
):
    builder = Build(spark, awkward, str(tmp_path))
    with stopped_at(Store, "commit"):
        indexing.index_build(spark, awkward, str(tmp_path))
    with pytest.raises(NotBuiltError):
        TextIndex.load(builder.workspace.store("index"))
    assert builder.index.documents.count() == builder.movies.count()
    assert Build(spark, awkward, str(tmp_path)).index_store.version == 1
    assert "In(term, [of,the])" in explain_plan(
        builder.index.only(["of", "the"]).postings
    )


def test_changed_input_is_reindexed(spark, tmp_path):
    for title in ("first", "second edition"):
        data_dir = write_tables(tmp_path / "data", movies=[(1, title, None)])
        postings = indexing.index_build(
            spark, data_dir, str(tmp_path / "out")
        ).collect()
        assert {row.term for row in postings} == set(title.split())


def test_overlapping_incremental_appends_match_single_append(spark, results, awkward):
    builder = Build(spark, awkward)
    store = builder.index_store
    base_files = set(builder.index.postings.inputFiles())
    for load_numbers in ([1, 2], [1, 2, 3, 4]):
        append_documents(
            store,
            builder.table("movie_arrivals").filter(F.col("load_no").isin(load_numbers)),
        )
    results.of(indexing.index_append, awkward)
    assert_same_index(
        store, results.workspace(indexing.index_append, awkward).store("live")
    )
    assert base_files <= set(store.read("postings").inputFiles())


def test_index_upserts_are_idempotent_and_order_independent(spark, results, awkward):
    builder = Build(spark, awkward)
    for load_numbers in ([4, 2], [1], [3, 2]):
        upsert_documents(
            builder.index_store,
            builder.table("movie_arrivals").filter(F.col("load_no").isin(load_numbers)),
        )
    results.of(indexing.index_upsert, awkward)
    expected_store = results.workspace(indexing.index_upsert, awkward).store("live")
    assert_same_index(builder.index_store, expected_store)
    n_null_ids = sum(
        row[2] is None for row in make_edge_case_tables()["movie_arrivals"]
    )
    assert expected_store.read("quarantined_arrivals").count() == n_null_ids


def test_interrupted_merge_preserves_ratings_and_rerun_is_idempotent(
    spark, awkward, tmp_path
):
    builder = Build(spark, awkward, str(tmp_path))
    original_ratings = builder.ratings.toArrow()
    with stopped_at(Store, "commit"):
        ratings.ratings_merge(spark, awkward, str(tmp_path))
    assert_same_rows(
        builder.workspace.store("ratings").read("ratings"), original_ratings
    )

    expected = run_sql(awkward, ratings_sql.MERGED_RATINGS)
    assert_same_rows(ratings.ratings_merge(spark, awkward, str(tmp_path)), expected)
    rerun_result = ratings.ratings_merge(spark, awkward, str(tmp_path)).toArrow()
    assert_same_rows(rerun_result.select([0, 1, 2]), expected.select([0, 1, 2]))
    assert set(rerun_result["outcome"].to_pylist()) == {"unchanged"}
    invalid_count_sql = "SELECT count(*) FROM rating_events WHERE isfinite(user_id::DOUBLE + movie_id + rating) IS NOT TRUE"
    assert (
        builder.workspace.store("live").read("quarantined_events").count(),
    ) == fetch_sql_row(awkward, invalid_count_sql)


def test_every_history_row_is_current_or_quarantined(results, data):
    current_ratings = results.of(ratings.ratings_current, data)
    quarantine = (
        results.workspace(ratings.ratings_current, data)
        .store("checked_ratings")
        .read("quarantine")
        .toArrow()
    )
    assert (
        len(current_ratings) + sum(quarantine["n_rows"].to_pylist()),
    ) == fetch_sql_row(data, "SELECT count(*) FROM ratings")
    assert set(quarantine["reason"].to_pylist()) == {"bad_rating", "copy", "superseded"}
