"""Tests for streaming jobs with incremental file input, interruptions and restarts."""

from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from reelrank.operators import skew
from reelrank.plans import search_sql
from reelrank.sources.store import Store
from reelrank.streaming import catalog, rating_events, requests, results_sql
from reelrank.streaming.runner import Feed
from tests.awkward import make_edge_case_tables
from tests.support import (
    SimulatedJobKill,
    make_arrow_table,
    assert_same_rows,
    run_sql,
    setting,
    stopped_at,
    collect_tuples,
)

STREAMS = {
    requests.search_stream: ("search_requests", search_sql.PERSONAL_RANKINGS),
    catalog.index_stream: ("movie_arrivals", results_sql.UPSERTED_VOCABULARY),
    rating_events.movie_means_stream: ("rating_events", results_sql.MERGED_MOVIE_MEANS),
    rating_events.cluster_assign_stream: (
        "rating_events",
        results_sql.ACTIVE_USER_CLUSTERS,
    ),
}


def make_batch_commit_predicate(batch_id):
    def is_batch_commit(store, **metadata):
        return any(
            key.startswith("stream of") and progress["last_batch"] == batch_id
            for key, progress in store.notes.items()
        )

    return is_batch_commit


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_with_late_and_duplicate_rows(
    spark, awkward, tmp_path, inbox, job
):
    table_name, expected_sql = STREAMS[job]
    rows = make_edge_case_tables()[table_name]
    pq.write_table(
        make_arrow_table(table_name, rows[len(rows) // 3 :]), inbox / "first.parquet"
    )
    pq.write_table(
        make_arrow_table(table_name, rows[: len(rows) // 2]), inbox / "second.parquet"
    )
    options = {
        "output": str(tmp_path / "workspace"),
        "feed": Feed(str(inbox), files_per_batch=1),
    }
    with stopped_at(Store, "commit", make_batch_commit_predicate(1)):
        job(spark, awkward, **options)
    assert_same_rows(job(spark, awkward, **options), run_sql(awkward, expected_sql))


def test_batch_committed_before_crash_is_not_reapplied(spark, awkward, tmp_path, inbox):
    pq.write_table(
        make_arrow_table(
            "rating_events", [(1, None, 1, 3.0, None, datetime(2025, 1, 1))]
        ),
        inbox / "a.parquet",
    )
    options = {"output": str(tmp_path / "workspace"), "feed": Feed(str(inbox))}
    original_commit = Store.commit

    def commit_then_crash(store, **metadata):
        if make_batch_commit_predicate(0)(store, **metadata):
            original_commit(store, **metadata)
            raise SimulatedJobKill("stopped on purpose")

    with stopped_at(Store, "commit", commit_then_crash):
        rating_events.movie_means_stream(spark, awkward, **options)
    rating_events.movie_means_stream(spark, awkward, **options)
    quarantine_df = Store(spark, f"{options['output']}/live").read("quarantined_events")
    assert collect_tuples(quarantine_df.select("event_id", "reason")) == [
        (1, "missing_id")
    ]


def test_daily_counts_update_incrementally(spark, awkward, tmp_path, inbox):
    def run_and_collect_counts():
        return sorted(
            collect_tuples(
                requests.request_health_stream(
                    spark, awkward, str(tmp_path / "out"), Feed(str(inbox))
                )
            )
        )

    monday = datetime(2025, 1, 6)
    friday = datetime(2025, 1, 10)
    assert run_and_collect_counts() == []
    first_request = (1, "the", "1", friday)
    late_request = (2, "?", "1", monday)
    pq.write_table(
        make_arrow_table("search_requests", [first_request]), inbox / "a.parquet"
    )
    assert run_and_collect_counts() == [(friday.date(), 1, 0, 0, 0, 1)]
    pq.write_table(
        make_arrow_table("search_requests", [first_request, late_request]),
        inbox / "b.parquet",
    )
    assert run_and_collect_counts() == [
        (monday.date(), 1, 0, 1, 0, 0),
        (friday.date(), 1, 0, 0, 0, 1),
    ]


def test_small_batch_pushes_down_user_and_movie_filters(spark, sample, tmp_path, inbox):
    request_batch = pq.read_table(f"{sample}/search_requests.parquet")[:4]
    pq.write_table(request_batch, inbox / "a.parquet")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "16k"),
        patch.object(skew, "scan_filter", wraps=skew.scan_filter) as scan_filter_spy,
    ):
        results_df = requests.search_stream(
            spark, sample, str(tmp_path / "out"), tier=3, feed=Feed(str(inbox))
        )
    assert {call.args[1] for call in scan_filter_spy.call_args_list} == {
        "user_id",
        "movie_id",
    }
    expected_sql = f"select * from ({search_sql.CLUSTERED_RANKINGS}) where request_id in (select request_id from few)"
    assert_same_rows(results_df, run_sql(sample, expected_sql, few=request_batch))
