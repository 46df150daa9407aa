"""Run any job or report by name: ``python -m cohortwise JOB DATA_DIR [--out DIR]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from cohortwise.jobs import JOBS
from cohortwise.models.budgets import FULL_BUDGET
from cohortwise.session import build_session
from cohortwise.sources.outputs import OutputFolder

_FOLDER_OPTIONS = {
    "upload_dir": ("--uploads", "folder of uploaded CSV files"),
    "landing_dir": ("--landing", "folder in which deliveries land"),
    "model_dir": ("--models", "folder of models that a training job saved"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortwise", description="Run a job or report of the cohort study."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.add_argument(
            "--out",
            dest="out_dir",
            help="folder for the result and every table the job writes",
        )
        job_params = inspect.signature(job).parameters
        for parameter, (flag, help_text) in _FOLDER_OPTIONS.items():
            if parameter in job_params:
                subparser.add_argument(flag, dest=parameter, help=help_text)
        if "budget" in job_params:
            budget_kwargs = {
                "action": "store_const",
                "const": FULL_BUDGET,
                "dest": "budget",
            }
            subparser.add_argument(
                "--full-budget",
                help="search the widest ranges, which takes hours",
                **budget_kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortwise").setLevel(logging.INFO)
    spark, job = build_session(), JOBS[args.job]
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        **{
            name: value
            for name, value in vars(args).items()
            if name in job_params and value is not None
        },
    )
    if args.out_dir:
        result = OutputFolder(spark, args.out_dir, args.job).parquet(
            f"{args.job}.parquet", result
        )
    result.show()


if __name__ == "__main__":
    main()
