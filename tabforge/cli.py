"""Command-line interface with one subcommand per job. Options are generated from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from typing import get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabforge.plans import scoring
from tabforge.plans.budget import TrainingBudget
from tabforge.plans.episodes import ingest as episode_ingest
from tabforge.plans.episodes import prepare as episode_prepare
from tabforge.plans.episodes import train as episode_train
from tabforge.plans.loans import approve as loan_approve
from tabforge.plans.loans import explore as loan_explore
from tabforge.plans.loans import ingest as loan_ingest
from tabforge.plans.loans import prepare as loan_prepare
from tabforge.plans.participants import severity
from tabforge.plans.sensors import readings
from tabforge.plans.survey import (
    augment,
    baseline,
    classify,
    combined,
    explain,
    search,
    validate,
)
from tabforge.plans.survey import explore as survey_explore
from tabforge.plans.workouts import explore as workout_explore
from tabforge.plans.workouts import train as workout_train
from tabforge.plans.workouts.prepare import BodyFeatures
from tabforge.session import build_session
from tabforge.streaming import deliveries
from tabforge.streaming import jobs as streams

COMMANDS: dict[str, Callable] = {
    "loans-ingest": loan_ingest.loan_csv_ingest,
    "loans-ingest-folder": loan_ingest.ingest_loan_folder,
    "loans-ingest-deliveries": loan_ingest.ingest_loan_deliveries,
    "loans-infer-types": loan_ingest.csv_type_inference,
    "loans-profile": loan_explore.loan_profile_job,
    "loans-prepare": loan_prepare.loan_prepare_job,
    "loans-approve": loan_approve.loan_approval_job,
    "survey-explore": survey_explore.survey_explore_job,
    "survey-baseline": baseline.survey_baseline_job,
    "survey-augment": augment.survey_augment_job,
    "survey-train-combined": combined.train_on_both_surveys,
    "survey-tune-auc": classify.tune_for_auc,
    "survey-tune-blend": classify.tune_for_blend,
    "survey-search": search.search_resumably,
    "survey-auc-curve": validate.trace_auc,
    "survey-revalidate": validate.revalidate,
    "survey-explain": explain.explain_saved_model,
    "episodes-ingest": episode_ingest.ingest_episode_csv,
    "episodes-ingest-deliveries": episode_ingest.ingest_episode_deliveries,
    "episodes-target-encode": episode_prepare.episode_target_encode,
    "episodes-save-preprocessing": episode_prepare.save_preprocessing,
    "episodes-train": episode_train.train_listening_model,
    "workouts-explore": workout_explore.workout_explore_job,
    "workouts-charts": workout_explore.write_chart_report,
    "workouts-search": workout_train.search_settings,
    "workouts-pruned-search": workout_train.search_with_pruning,
    "workouts-fold-average": workout_train.train_fold_average,
    "workouts-resume": workout_train.train_from_saved_settings,
    "workouts-refit": workout_train.train_and_refit,
    "workouts-save-model": workout_train.save_calorie_model,
    "severity-ensemble": severity.predict_by_ensemble,
    "severity-vote": severity.predict_by_vote,
    "sensors-export": readings.series_folder_scan,
    "sensors-merge": deliveries.merge_delivery,
    "score": scoring.score_with_saved_model,
    "stream-readings": streams.summarise_readings,
    "stream-answers": streams.count_answers,
    "stream-episodes": streams.transform_episodes,
    "stream-workouts": streams.score_workouts,
}


def _add_cli_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is TrainingBudget:
        for limit_name in ("rounds", "patience", "trials"):
            subparser.add_argument(
                f"--{limit_name}",
                type=int,
                help=f"lower the job's own {limit_name} to this",
            )
    elif parameter.annotation is streams.FileStreamSource:
        subparser.add_argument(
            flag, required=True, help="the folder that Parquet files arrive in"
        )
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument(
            "--every", help="keep watching at this interval, such as '1 minute'"
        )
    elif parameter.annotation is BodyFeatures:
        for name, enabled in asdict(parameter.default).items():
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                action=argparse.BooleanOptionalAction,
                default=enabled,
            )
    elif get_origin(parameter.annotation) is Sequence:
        subparser.add_argument(
            flag,
            type=get_args(parameter.annotation)[0],
            nargs="+",
            default=parameter.default,
        )
    elif parameter.annotation is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.annotation in (float | None, int | None):
        subparser.add_argument(
            flag, type=get_args(parameter.annotation)[0], default=parameter.default
        )
    else:
        required = parameter.default in (None, parameter.empty)
        arg_type = parameter.annotation if parameter.annotation in (int, float) else str
        subparser.add_argument(
            flag, type=arg_type, required=required, default=parameter.default
        )


def parse_command(argv: Sequence[str] | None = None) -> tuple[Callable, dict]:
    """Parse the command line and return the selected job and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="tabforge", description="Tabular machine-learning jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_cli_options(subparser, parameter)
    options = vars(parser.parse_args(argv))
    if "rounds" in options:
        options["budget"] = TrainingBudget(
            options.pop("rounds"), options.pop("patience"), options.pop("trials")
        )
    if "bmi" in options:
        options["body"] = BodyFeatures(
            **{field.name: options.pop(field.name) for field in fields(BodyFeatures)}
        )
    if "inbox" in options:
        options["inbox"] = streams.FileStreamSource(
            options["inbox"], options.pop("files_per_batch"), options.pop("every")
        )
    return COMMANDS[options.pop("command")], options


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then await its streaming query, show its first result rows or print its output path."""
    job, options = parse_command(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tabforge").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    else:
        print(result)
