"""Command-line interface. Run ``python -m reelrank --help`` for usage."""

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.clusters import FilledRatings
from reelrank.operators.datasets import UserDatasets
from reelrank.operators.forests import UserForests
from reelrank.operators.prediction_lists import PredictionLists
from reelrank.operators.ranking import SIGNALS_BY_TIER
from reelrank.operators.requests import user_id_from
from reelrank.operators.tree_export import node_table
from reelrank.plans import (
    clustering,
    documents,
    evaluation,
    features,
    indexing,
    loading,
    matrices,
    models,
    ratings,
    refreshing,
    search,
    search_reports,
)
from reelrank.plans.build import Build, CsvArtefactBuilder
from reelrank.plans.live import Live
from reelrank.plans.serving import Served
from reelrank.session import build_session
from reelrank.sources.store import NotBuiltError, Workspace
from reelrank.streaming import catalog, rating_events, requests
from reelrank.streaming.runner import Feed

_JOB_MODULES = (
    *(loading, indexing, features, documents, ratings, matrices, clustering, models),
    *(search, refreshing, search_reports, evaluation, catalog, rating_events, requests),
)

_USER_VIEWS: dict[str, Callable[[Workspace, int], DataFrame]] = {
    "filled": lambda ws, user_id: FilledRatings.load(
        ws.store("filled_ratings")
    ).of_user(user_id),
    "train": lambda ws, user_id: UserDatasets.load(ws.store("user_datasets")).of_user(
        user_id, "train"
    ),
    "predict": lambda ws, user_id: UserDatasets.load(ws.store("user_datasets")).of_user(
        user_id, "predict"
    ),
    "predictions": lambda ws, user_id: PredictionLists.load(
        ws.store("predictions")
    ).of_user(user_id),
    "trees": lambda ws, user_id: node_table(
        UserForests.load(ws.store("forests")).of_user(user_id).trees
    ),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "search" and options.tier > 1:
        if options.user is None or bool(options.movies) != bool(options.ratings):
            parser.error(
                "tiers 2 to 4 need --user, and either both CSV folders or neither"
            )
    try:
        result_df = options.action(
            SparkSession.getActiveSession() or build_session(), options
        )
    except NotBuiltError as error:
        parser.exit(1, f"{error}\n")
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=60)


def _index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return loading.index_from_csv(spark, None, options.workspace, options.movies)


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    report_df = loading.full_rebuild(
        spark, None, options.workspace, options.movies, options.ratings
    )
    if options.per_user_tables:
        builder = CsvArtefactBuilder(
            spark, None, options.workspace, options.movies, options.ratings
        )
        builder.datasets_store()
        builder.predictions_store(builder.forests_store())
    return report_df


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    builder = CsvArtefactBuilder(
        spark, None, options.workspace, options.movies, options.ratings
    )
    if options.movies:
        builder.prepare(options.tier)
    return search.answer_one(
        builder.workspace, options.query, options.user, options.tier
    )


def _serve(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    builder = Build(spark, None, options.workspace)
    return requests.serve(
        builder, Served.latest(builder.workspace, options.tier), _build_feed(options)
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    live = Live(Build(spark, options.data, options.workspace))
    return (
        live.update(live.refresh)
        .read("user_clusters")
        .groupBy("cluster_id")
        .count()
        .orderBy("cluster_id")
    )


def _user(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _USER_VIEWS[options.view](Workspace(spark, options.workspace), options.user)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    kwargs = {
        "output": options.workspace,
        "feed": _build_feed(options),
        "tier": options.tier,
    }
    job_params = inspect.signature(job).parameters
    return job(
        spark,
        options.data,
        **{
            name: value
            for name, value in kwargs.items()
            if value and name in job_params
        },
    )


def _build_feed(options: argparse.Namespace) -> Feed:
    return Feed(inbox=options.inbox, interval=options.interval)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelrank", description="Personalised movie search on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, summary: str, needs_workspace: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--workspace",
            required=needs_workspace,
            help="folder of the stored artefacts",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to print"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder instead"
        )
        return subparser

    def add_stream_args(subparser: argparse.ArgumentParser, required: bool) -> None:
        subparser.add_argument(
            "--inbox",
            required=required,
            help="folder in which the stream's Parquet files arrive",
        )
        subparser.add_argument(
            "--interval",
            help="keep running, and look for files this often, such as '10 seconds'",
        )

    index_cmd = add_command("index", _index, "index a folder of catalog CSV files")
    index_cmd.add_argument(
        "--movies", required=True, help="folder of catalog CSV files"
    )

    rebuild_cmd = add_command(
        "rebuild", _rebuild, "build all that the four search tiers need from CSV files"
    )
    rebuild_cmd.add_argument(
        "--movies", required=True, help="folder of catalog CSV files"
    )
    rebuild_cmd.add_argument(
        "--ratings", required=True, help="folder of rating CSV files"
    )
    rebuild_cmd.add_argument(
        "--per-user-tables",
        action="store_true",
        help="also store datasets and prediction lists",
    )

    search_cmd = add_command(
        "search", _search, "rank the titles for one query", needs_workspace=False
    )
    search_cmd.add_argument("query")
    search_cmd.add_argument("--user", type=user_id_from, help="the searching user's id")
    search_cmd.add_argument(
        "--tier", type=int, choices=sorted(SIGNALS_BY_TIER), default=2
    )
    search_cmd.add_argument(
        "--movies",
        help="first bring the workspace up to date with this catalog CSV folder",
    )
    search_cmd.add_argument("--ratings", help="and with this rating CSV folder")

    serve_cmd = add_command("serve", _serve, "answer requests as they arrive")
    serve_cmd.add_argument(
        "--tier", type=int, choices=sorted(SIGNALS_BY_TIER), default=2
    )
    add_stream_args(serve_cmd, required=True)

    refresh_cmd = add_command(
        "refresh", _refresh, "renew clusters, features and forests after updates"
    )
    refresh_cmd.add_argument("--data", required=True, help="folder of the input tables")

    user_cmd = add_command("user", _user, "show what is stored for one user")
    user_cmd.add_argument("user", type=user_id_from)
    user_cmd.add_argument("view", choices=list(_USER_VIEWS))

    run_cmd = add_command(
        "run", _run, "run any job on a folder of Parquet tables", needs_workspace=False
    )
    run_cmd.add_argument("job", choices=list(discover_jobs()), metavar="job")
    run_cmd.add_argument("--data", required=True, help="folder of the input tables")
    run_cmd.add_argument("--tier", type=int, choices=sorted(SIGNALS_BY_TIER))
    add_stream_args(run_cmd, required=False)

    subparsers.add_parser("jobs", help="list the jobs")
    return parser
