"""Validate approximate and randomized jobs against exact results."""

import random

import pytest

from reelrank.plans import ratings, search, search_reports
from reelrank.plans.ratings_sql import CURRENT_RATINGS_CTE, MOVIE_RATING_MEANS
from reelrank.plans.search_reports_sql import HIT_COUNTS
from reelrank.plans.search_sql import TEXT_SEARCH_CTE
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_sql,
    fetch_sql_row,
    collect_tuples,
    write_tables,
)

JOBS = [
    *(ratings.approx_matrix_sizes, ratings.approx_most_rated, ratings.holdout_split),
    *(search_reports.approx_hit_counts, search_reports.approx_score_quantiles),
]


def approx_estimate(expected, rel_tolerance):
    return pytest.approx(expected, rel=rel_tolerance, abs=2)


def test_hit_counts_are_within_five_percent(results, data):
    exact_counts = {
        request_id: total
        for request_id, total, _ in collect_tuples(run_sql(data, HIT_COUNTS))
    }
    term_counts_sql = "SELECT request_id, (SELECT count(*) FROM terms WHERE list_contains(words, term)) AS n_terms FROM requests"
    actual = results.of(search_reports.approx_hit_counts, data)
    assert_same_rows(
        actual.drop_columns("est_hits"),
        run_sql(data, f"WITH {TEXT_SEARCH_CTE} {term_counts_sql}"),
    )
    for request_id, n_terms, estimate in collect_tuples(actual):
        assert estimate == approx_estimate(exact_counts[request_id], 0.05) and (
            estimate == 0
        ) == (n_terms == 0)


def test_requests_with_same_term_set_get_same_estimate(spark, tmp_path):
    rng = random.Random(1)
    words = [f"w{rank}" for rank in range(1, 30)]
    titles = (
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 30)], k=2))
        for _ in range(20_000)
    )
    term_sets = [rng.sample(words, 6) for _ in range(150)]
    texts = [
        " ".join(terms + terms[i : i + 1]) for terms in term_sets for i in range(7)
    ]
    requests = [(*request, "1", None) for request in enumerate(texts)]
    data = write_tables(
        tmp_path,
        movies=[(*movie, None) for movie in enumerate(titles)],
        search_requests=requests,
    )
    actual = collect_tuples(search_reports.approx_hit_counts(spark, data))
    assert len(
        {(request_id // 7, estimate) for request_id, _, estimate in actual}
    ) == len(term_sets)


def test_matrix_sizes_are_within_five_percent(results, data):
    exact_sql = """
        WITH usable AS (FROM ratings WHERE isfinite(rating))
        SELECT until, count(*), count(DISTINCT user_id), count(DISTINCT movie_id), count(DISTINCT (user_id, movie_id))
        FROM usable, (SELECT DISTINCT year(rated_at) AS until FROM usable)
        WHERE coalesce(year(rated_at), until) <= until GROUP BY until ORDER BY until"""
    expected = [
        (year, n_rows, *(approx_estimate(n, 0.05) for n in counts))
        for year, n_rows, *counts in collect_tuples(run_sql(data, exact_sql))
    ]
    assert (
        sorted(collect_tuples(results.of(ratings.approx_matrix_sizes, data)))
        == expected
    )


def test_duplicate_rows_do_not_change_matrix_estimates(
    spark, results, sample, tmp_path
):
    history = collect_tuples(run_sql(sample, "FROM ratings"))
    estimates_df = ratings.approx_matrix_sizes(
        spark, write_tables(tmp_path, ratings=history[::-3] + history)
    )
    assert_same_rows(
        estimates_df.drop("n_rows"),
        results.of(ratings.approx_matrix_sizes, sample).drop_columns("n_rows"),
    )


def test_approx_most_rated_finds_top_movies(results, data):
    exact_counts = {
        movie_id: count
        for movie_id, count, _ in collect_tuples(run_sql(data, MOVIE_RATING_MEANS))
    }
    actual = sorted(
        collect_tuples(results.of(ratings.approx_most_rated, data)),
        key=lambda row: (-row[2], row[1]),
    )
    assert [rank for rank, _, _ in actual] == list(
        range(1, min(1000, len(exact_counts)) + 1)
    )
    assert all(
        estimate == approx_estimate(exact_counts[movie_id], 0.1)
        for _, movie_id, estimate in actual
    )
    cutoff = sorted(exact_counts.values(), reverse=True)[len(actual) - 1]
    assert {
        movie_id
        for movie_id, count in exact_counts.items()
        if count > 1.25 * cutoff + 4
    } <= {movie_id for _, movie_id, _ in actual}


def test_score_percentiles_are_within_half_a_percent(results, data):
    search_results = results.of(search.search_personalized, data)
    actual = results.of(search_reports.approx_score_quantiles, data)
    assert len(actual) == 24
    for component, percentile, n_values, estimate in collect_tuples(actual):
        values = search_results[component].drop_null().to_numpy()
        assert n_values == len(values)
        assert 100 * (values < estimate - 1e-6).mean() <= percentile + 0.5
        assert 100 * (values <= estimate + 1e-6).mean() >= percentile - 0.5


def test_split_holds_out_twenty_percent_per_user(results, data):
    actual = results.of(ratings.holdout_split, data)
    n_test_expr = "ceil(count(*) OVER (PARTITION BY user_id) / 5)::BIGINT"
    expected_sql = f"WITH {CURRENT_RATINGS_CTE} SELECT *, {n_test_expr} AS n_test FROM current_ratings"
    assert_same_rows(actual.drop_columns("split"), run_sql(data, expected_sql))
    count_mismatch_sql = "SELECT user_id FROM found GROUP BY user_id, n_test HAVING count(*) FILTER (split = 'test') <> n_test"
    assert collect_tuples(run_sql(data, count_mismatch_sql, found=actual)) == []


def test_split_is_uncorrelated_with_rating_and_movie_id(results, sample):
    residual_expr = (
        "(split = 'test')::INT - n_test / count(*) OVER (PARTITION BY user_id)"
    )
    correlation_sql = f"SELECT corr(surplus, rating), corr(surplus, movie_id) FROM (SELECT *, {residual_expr} AS surplus FROM found)"
    assert fetch_sql_row(
        sample, correlation_sql, found=results.of(ratings.holdout_split, sample)
    ) == pytest.approx((0, 0), abs=0.02)


def test_user_split_is_independent_of_row_order_and_other_users(
    spark, results, awkward, tmp_path
):
    single_user_data = write_tables(
        tmp_path,
        ratings=[
            row for row in reversed(make_edge_case_tables()["ratings"]) if row[0] == 3
        ],
    )
    expected = [
        row
        for row in collect_tuples(results.of(ratings.holdout_split, awkward))
        if row[0] == 3
    ]
    assert sorted(
        collect_tuples(ratings.holdout_split(spark, single_user_data))
    ) == sorted(expected)
