"""Run one of the jobs from route text files to distance text files."""

import argparse
from collections.abc import Sequence

from milepost.operators.buckets import DEFAULT_BUCKETS
from milepost.plans import text_jobs
from milepost.session import build_session

JOBS = {
    "direct": text_jobs.run_direct_distance_stages,
    "within-hops": text_jobs.run_shortest_within_hops,
    "bucketed": text_jobs.run_bucketed_shortest_distances,
    "all-pairs": text_jobs.run_all_pairs_distances,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match the job function's parameters."""
    parser = argparse.ArgumentParser(prog="milepost", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("source", help="folder of route text files")
        subparser.add_argument(
            "intermediate", help="folder for the stages before the last"
        )
        subparser.add_argument("output", help="folder for the result")
        subparser.add_argument(
            "--replace",
            action="store_true",
            help="replace the folders of an earlier run",
        )
        rejection_group = subparser.add_mutually_exclusive_group()
        rejection_group.add_argument(
            "--quarantine", help="folder for rejected lines (default: OUTPUT_rejected)"
        )
        rejection_group.add_argument(
            "--fail-on-rejected",
            action="store_true",
            help="fail if any line is rejected",
        )
    subparsers.choices["within-hops"].add_argument(
        "--max-hops", type=int, default=3, help="default: %(default)s"
    )
    subparsers.choices["bucketed"].add_argument(
        "--num-buckets", type=int, default=DEFAULT_BUCKETS, help="default: %(default)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line. Exit with a non-zero status on any failure."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = JOBS[arguments.pop("job")]
    mode = "overwrite" if arguments.pop("replace") else "errorifexists"
    options = text_jobs.JobOptions(
        arguments.pop("quarantine"), arguments.pop("fail_on_rejected"), mode
    )
    try:
        job(build_session(), options=options, **arguments)
    except (FileExistsError, ValueError) as error:
        parser.exit(1, f"milepost: {error}\n")
