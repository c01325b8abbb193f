"""Recommenders on Spark: run an end-to-end recommender on text files, or any job on a data folder."""

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tastegrid import defaults
from tastegrid.plans import end_to_end, recommendations, serving
from tastegrid.plans.registry import JOBS
from tastegrid.session import build_session
from tastegrid.storage.scratch import scratch_scope
from tastegrid.storage.versions import OutputFolder

FILE_COMMANDS = {
    "recommend": (end_to_end.recommend_from_files, ["ratings_path", "catalog_path"]),
    "evaluate": (end_to_end.evaluate_from_file, ["ratings_path"]),
    "follow": (end_to_end.follow_ratings, ["ratings_path", "catalog_path"]),
    "publish": (serving.publish_recommender, ["data_dir"]),
    "matrix": (end_to_end.build_matrix_file, ["ratings_path"]),
    "factorize": (end_to_end.factorize_matrix_file, ["matrix_path"]),
    "factorize-ratings": (end_to_end.factorize_ratings_file, ["ratings_path"]),
    "factorize-starts": (end_to_end.factorize_from_starts, ["ratings_path"]),
    "evaluate-factors": (end_to_end.evaluate_factors_from_file, ["ratings_path"]),
}
# Help text for the model parameters. A command gets an option for each one in its signature.
PARAMETERS = {
    "user": "the user whose list is shown",
    "k": "neighbours per user",
    "n": "products per list",
    "min_common": "products that neighbours must share",
    "rank": "factors per vector",
    "reg": "strength of the regularisation",
    "iterations": "passes of alternating least squares",
    "seeds": "the seeds of the start vectors, one fit for each",
    "start": "a Parquet table of start vectors for one more fit",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command, and clean up its intermediate tables."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is list_jobs:
        list_jobs()
        return
    spark = build_session("tastegrid")
    with scratch_scope(spark):
        command(spark, **options)


def list_jobs() -> None:
    """List the jobs available to the run command."""
    for name, job in JOBS.items():
        print(f"{name:31}{_get_help_summary(job)}")


def run_job(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output: str,
    settings: list[tuple[str, object]],
) -> None:
    """Run a job on a data folder, and publish its result as Parquet."""
    job_kwargs = dict(settings)
    output_folder = OutputFolder(spark, output)
    if "output" in inspect.signature(JOBS[job]).parameters:
        job_kwargs["output"] = output_folder.child("store").path
    result_folder = output_folder.child("result")
    result_folder.publish(JOBS[job](spark, data_dir, **job_kwargs))
    print(result_folder.current_path())


def look_up(
    spark: SparkSession,
    data_dir: str,
    user: int,
    users: str | None,
    store: str | None,
    output: str | None,
) -> None:
    """Show recommendations for one user or a Parquet table of users."""
    target_users = user if users is None else spark.read.parquet(users)
    recs_df = recommendations.chosen_user_lists(spark, data_dir, target_users, store)
    OutputFolder(spark, output).publish(recs_df).show(truncate=False)


def answer(
    spark: SparkSession,
    store: str,
    user: int,
    users: str | None,
    fresh: str | None,
    output: str | None,
) -> None:
    """Serve recommendations from a published store for one user or a Parquet table of users."""
    target_users = user if users is None else spark.read.parquet(users)
    recs_df = serving.answer_users(
        spark, store, target_users, fresh and spark.read.parquet(fresh)
    )
    if output or users:
        OutputFolder(spark, output).publish(recs_df).show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastegrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, path_args: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_help_summary(command),
            description=_get_help_summary(command),
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    for name, (command, path_args) in FILE_COMMANDS.items():
        subparser = add_command(
            name, _with_output_path(command), [*path_args, "output"]
        )
        for key, parameter in inspect.signature(command).parameters.items():
            if key in PARAMETERS:
                flag = f"--{key.replace('_', '-')}"
                subparser.add_argument(
                    flag, **_argument_kwargs(parameter.default), help=PARAMETERS[key]
                )

    answer_parser = add_command("answer", answer, ["store"])
    lookup_parser = add_command("lookup", look_up, ["data_dir"])
    lookup_parser.add_argument(
        "--store", help="a store to read the lists from, published if it is empty"
    )
    answer_parser.add_argument(
        "--fresh", help="a Parquet log of the ratings since it was published"
    )
    for subparser in (answer_parser, lookup_parser):
        subparser.add_argument("--output", help="where to publish all lists")
        user_group = subparser.add_mutually_exclusive_group()
        user_group.add_argument(
            "--user",
            **_argument_kwargs(defaults.DEFAULT_USER_ID),
            help=PARAMETERS["user"],
        )
        user_group.add_argument(
            "--users", help="a Parquet table with the column user_id"
        )

    add_command("jobs", list_jobs)
    run_parser = add_command("run", run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("output")
    run_parser.add_argument(
        "--set",
        dest="settings",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as a Python literal or as plain text",
    )
    return parser


def _argument_kwargs(default: object) -> dict[str, object]:
    """Infer the ``add_argument`` keyword arguments for an option from its default value."""
    if isinstance(default, tuple):
        return {"default": default, "type": type(default[0]), "nargs": "*"}
    return {"default": default, "type": str if default is None else type(default)}


def _with_output_path(command: Callable) -> Callable:
    @wraps(command)
    def wrapper(spark: SparkSession, output: str, **options: object) -> None:
        command(spark, output=output, **options)
        latest_version = OutputFolder(spark, output).latest()
        if latest_version:
            print(latest_version.path)

    return wrapper


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _get_help_summary(command: Callable[..., DataFrame | None]) -> str:
    return inspect.getdoc(command).splitlines()[0]
