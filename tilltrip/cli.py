"""Command-line interface: ``tilltrip JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from tilltrip.catalog import JOBS
from tilltrip.models.learners import LEARNERS
from tilltrip.operators.vocabulary import FeatureSet
from tilltrip.plans.full_run import run_on_csv_files
from tilltrip.plans.training import submit_saved_model
from tilltrip.session import build_session

# Each subcommand exposes only the options that appear in its job's signature.
_OPTIONS = {
    "output_dir": {"help": "where to write", "required": True},
    "features_dir": {
        "help": "prepared feature files to start from, instead of the tables"
    },
    "model_dir": {"help": "a saved classifier to use, instead of fitting one first"},
    "feature_set": {"help": "department (the default) or fineline", "type": FeatureSet},
    "since": {
        "help": "the first upload day to read, as YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "learner": {
        "help": "the kind of model (default: boosted)",
        "choices": list(LEARNERS),
    },
    "settings": {"help": 'its settings, such as {"rounds": 50}', "type": json.loads},
    "grid": {"help": 'candidates, such as [{"depth": [2, 4]}]', "type": json.loads},
    "components": {"help": "how many directions to keep (default: 50)", "type": int},
    "replay": {
        "help": "stream a copy of the table, cut into so many batches",
        "type": int,
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tilltrip", description="Basket analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (run_on_csv_files, submit_saved_model, *JOBS.values()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input data")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        subparser.add_argument(
            "--result", help="a new Parquet folder for the returned rows"
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _OPTIONS:
                flag = "--" + name.replace("_", "-")
                option = {"required": parameter.default is parameter.empty} | _OPTIONS[
                    name
                ]
                subparser.add_argument(flag, default=argparse.SUPPRESS, **option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to Parquet, or show it if ``--result`` is not set."""
    options = vars(build_parser().parse_args(argv))
    job, master, result_path = (
        options.pop(name) for name in ("job", "master", "result")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tilltrip").setLevel(logging.INFO)
    result_df = job(build_session(master), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
