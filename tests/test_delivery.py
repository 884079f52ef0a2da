"""End-to-end tests from CSV ingestion to rankings, run through both the jobs and the CLI."""

from itertools import groupby

import pytest

from reelrank import cli
from reelrank.plans import loading, loading_sql, search, search_sql
from reelrank.sources.csv_files import read_lines
from reelrank.sources.store import Store, Workspace
from tests.support import assert_same_rows, run_sql, setting, stopped_at, collect_tuples


def write_csv_files(data_dir, table_name, output_dir, line_terminator="\n"):
    """Write a table of raw lines as one CSV file per ``file_name`` and return the output directory."""
    lines = collect_tuples(
        run_sql(
            data_dir, f"SELECT file_name, line_text FROM {table_name} ORDER BY line_id"
        )
    )
    for file_name, file_lines in groupby(lines, key=lambda line: line[0]):
        (output_dir / file_name).write_bytes(
            "".join(text + line_terminator for _, text in file_lines).encode()
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def delivery(awkward, tmp_path_factory):
    return {
        "movies_csv": write_csv_files(
            awkward, "movie_lines", tmp_path_factory.mktemp("movies")
        ),
        "ratings_csv": write_csv_files(
            awkward, "rating_lines", tmp_path_factory.mktemp("ratings"), "\r\n"
        ),
    }


@pytest.fixture(scope="module")
def workspace(spark, awkward, delivery):
    """Return a workspace whose rebuild was interrupted before the clusters were committed and then resumed."""
    workspace = Workspace(spark)
    with stopped_at(
        Store,
        "commit",
        lambda store, **metadata: store.folder.endswith("/fitted_clusters"),
    ):
        loading.full_rebuild(spark, None, workspace.folder, **delivery)
    assert not workspace.store("filled_ratings").version
    report_df = loading.full_rebuild(spark, None, workspace.folder, **delivery)
    assert_same_rows(report_df, run_sql(awkward, loading_sql.ARTEFACT_SIZES))
    return workspace


def test_line_numbers_are_preserved_across_input_splits(spark, sample, tmp_path):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        lines_df = read_lines(spark, write_csv_files(sample, "movie_lines", tmp_path))
    expected_sql = "SELECT * REPLACE (row_number() OVER (ORDER BY file_name, line_no) AS line_id) FROM movie_lines"
    assert_same_rows(lines_df, run_sql(sample, expected_sql))


def test_reject_report_is_identical_for_csv_files_and_line_tables(
    spark, awkward, delivery
):
    assert_same_rows(
        loading.csv_reject_report(spark, None, **delivery),
        run_sql(awkward, loading_sql.LINE_OUTCOMES),
    )


def test_resumed_rebuild_skips_completed_stages(workspace):
    artefacts = [
        "catalog",
        "ratings",
        "index",
        "movie_means",
        "fitted_clusters",
        "filled_ratings",
        "forests",
    ]
    assert [workspace.store(artefact).version for artefact in artefacts] == [1] * len(
        artefacts
    )


def test_rejected_records_are_quarantined_with_location_and_reason(workspace):
    quarantined_rows = collect_tuples(workspace.store("catalog").read("quarantine"))
    assert ("b c+d.csv", 2, "2,Late,x", "repeated") in quarantined_rows
    assert ("a.csv", 7, "", "malformed") in quarantined_rows
    assert ("a.csv", 7, "3,1,NaN,1", "bad_rating") in collect_tuples(
        workspace.store("ratings").read("quarantine")
    )


@pytest.mark.parametrize("tier", "1234")
def test_cli_search_serves_every_tier_from_rebuilt_workspace(workspace, capsys, tier):
    cli.main(
        [
            "search",
            "vormel",
            "--user",
            "02",
            "--tier",
            tier,
            "--workspace",
            workspace.folder,
        ]
    )
    assert "The Vormel (1999)" in capsys.readouterr().out


def test_cli_search_reads_directly_from_csv_files(spark, awkward, delivery, tmp_path):
    input_args = [
        "--movies",
        delivery["movies_csv"],
        "--ratings",
        delivery["ratings_csv"],
    ]
    cli.main(
        [
            "search",
            "The Vormel of Melfal",
            "--user",
            "2",
            *input_args,
            "--save",
            str(tmp_path / "ranking"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "ranking")),
        run_sql(awkward, search_sql.SINGLE_RANKING),
    )


def test_rejects_user_id_with_non_digit_characters(spark, delivery):
    with pytest.raises(ValueError, match="digits only"):
        search.search_one_request(spark, None, "vormel", "2 ", **delivery)
    with pytest.raises(SystemExit):
        cli.main(["search", "vormel", "--user", "two"])


def test_cli_runs_job_by_name(spark, awkward, capsys):
    cli.main(["run", "corpus_statistics", "--data", awkward])
    assert "avgdl" in capsys.readouterr().out


def test_cli_exits_with_error_message_for_missing_artefact(workspace, capsys):
    with pytest.raises(SystemExit):
        cli.main(["user", "2", "predictions", "--workspace", workspace.folder])
    assert "never built" in capsys.readouterr().err
