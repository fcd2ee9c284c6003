"""Command-line interface: `careloom list` and `careloom JOB SOURCE_DIR [options]`.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from careloom.jobs import AREAS
from careloom.session import build_session
from careloom.sinks import Layout, Table

Job = Callable[..., DataFrame]
Areas = Mapping[str, Sequence[Job]]


def main(argv: Sequence[str] | None = None, areas: Areas = AREAS) -> None:
    jobs = {job.__name__: job for area_jobs in areas.values() for job in area_jobs}
    args = _build_parser(jobs).parse_args(argv)
    if args.job == "list":
        print(_format_job_list(areas))
        return
    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    spark = build_session(args.cores)
    result = run_job(spark, job, args.source_dir, args.output_dir, **options)
    if args.output_dir is None:
        result.show(args.show, truncate=False)


def run_job(
    spark: SparkSession, job: Job, source_dir: str, output_dir: str | None, **options
) -> DataFrame:
    """Run a job and return its result.

    Jobs that accept `output_dir` handle their own writes. For other jobs, the result is written
    to a table named after the job if `output_dir` is set.
    """
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, source_dir, output_dir, **options)
    result = job(spark, source_dir, **options)
    if output_dir is None:
        return result
    return Table(spark, output_dir, Layout(job.__name__)).replace(result).read()


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="careloom", description="Customer-care analytics jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    subparsers.add_parser("list", help="name all jobs and say what each does")
    for name, job in jobs.items():
        job_parser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=argparse.RawTextHelpFormatter,
        )
        job_parser.add_argument("source_dir", help="the folder of the source tables")
        job_parser.add_argument(
            "--output-dir", help="where to store; without it rows are printed"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        job_parser.add_argument(
            "--cores", type=int, help="run on this many cores of this machine"
        )
        for option in _get_job_options(job):
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help="default: %(default)s",
                **_get_argument_kwargs(option),
            )
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        p for p in parameters if p.name not in ("spark", "source_dir", "output_dir")
    ]


def _get_argument_kwargs(option: inspect.Parameter) -> dict:
    annotated_types = get_args(option.annotation) or (option.annotation,)
    [option_type] = (t for t in annotated_types if t is not NoneType)
    if option_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if option_type is date else option_type}


def _format_job_list(areas: Areas) -> str:
    width = max(len(job.__name__) for jobs in areas.values() for job in jobs)
    lines = []
    for area, jobs in areas.items():
        lines.append(area)
        lines += [
            f"  {job.__name__:{width}}  {job.__doc__.splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines)
