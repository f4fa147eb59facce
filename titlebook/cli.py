"""Command-line interface: ``python -m titlebook {clean,count,run,current,query,list} ...``."""

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from titlebook.catalog import all_queries
from titlebook.plans.cleaning import clean_results
from titlebook.plans.counting import titles_by_conference, titles_named, titles_since
from titlebook.plans.full_run import COUNT_JOBS, clean_then_count_all
from titlebook.presets import BASKETBALL
from titlebook.rules import FIRST_CONFERENCE_SEASON, NAMED, NUMBERED, Rules
from titlebook.session import build_session
from titlebook.sources.tables import Tables
from titlebook.storage.folders import resolve_published_folder


def _rules(spark: SparkSession, args: argparse.Namespace) -> Rules:
    rules = (
        Tables(spark, args.dictionaries).rules() if args.dictionaries else BASKETBALL
    )
    return replace(rules, cutoff=args.cutoff)


def _cmd_clean(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    clean_results(spark, args.source, args.target, _rules(spark, args), args.on_error)


def _count(args: argparse.Namespace) -> None:
    job_args = (build_session(args.master), args.source, args.target)
    if args.since is not None:
        titles_since(
            *job_args, args.since, NAMED if args.named else NUMBERED, args.on_error
        )
    elif args.named:
        titles_named(*job_args, args.on_error)
    else:
        titles_by_conference(*job_args, args.on_error)


def _cmd_run(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    clean_then_count_all(
        spark,
        args.source,
        args.target,
        _rules(spark, args),
        args.jobs,
        args.on_error,
        args.resume,
    )


def _cmd_current(args: argparse.Namespace) -> None:
    print(resolve_published_folder(build_session(args.master), args.place))


def _cmd_query(args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](build_session(args.master), args.data_dir)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=60)


def _cmd_list(args: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; by default the one Spark is set up with"
    )

    io_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    io_parser.add_argument("source", help="file or folder of headerless UTF-8 lines")
    io_parser.add_argument("target", help="output folder, which must not exist yet")
    io_parser.add_argument(
        "--on-error",
        choices=["fail", "drop"],
        default="fail",
        help="what a malformed line does",
    )

    rules_parser = argparse.ArgumentParser(add_help=False, parents=[io_parser])
    rules_parser.add_argument(
        "--dictionaries",
        metavar="FOLDER",
        help="holds team_aliases.parquet and conference_members.parquet; "
        "by default the built-in basketball dictionaries are used",
    )
    rules_parser.add_argument(
        "--cutoff",
        type=int,
        default=FIRST_CONFERENCE_SEASON,
        help="first season that is tagged",
    )

    parser = argparse.ArgumentParser(
        prog="titlebook",
        description="Clean, classify and count the results of sports finals.",
    )
    subparsers = parser.add_subparsers(required=True)

    clean_parser = subparsers.add_parser(
        "clean", parents=[rules_parser], help="rename teams and tag champions"
    )
    clean_parser.set_defaults(command=_cmd_clean)

    count_parser = subparsers.add_parser(
        "count", parents=[io_parser], help="count titles in cleaned lines"
    )
    count_parser.add_argument(
        "--named", action="store_true", help="write named, not numbered, outputs"
    )
    count_parser.add_argument(
        "--since", type=int, metavar="SEASON", help="leave out earlier seasons"
    )
    count_parser.set_defaults(command=_count)

    run_parser = subparsers.add_parser(
        "run", parents=[rules_parser], help="clean, then write the counts"
    )
    run_parser.add_argument(
        "--jobs", nargs="+", choices=list(COUNT_JOBS), default=list(COUNT_JOBS)
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="continue a run that has stopped"
    )
    run_parser.set_defaults(command=_cmd_run)

    current_parser = subparsers.add_parser(
        "current", parents=[session_parser], help="locate a published output"
    )
    current_parser.add_argument("place", help="path at which the output is published")
    current_parser.set_defaults(command=_cmd_current)

    query_parser = subparsers.add_parser(
        "query", parents=[session_parser], help="run a query on a data folder"
    )
    query_parser.add_argument("name", choices=list(all_queries()), metavar="name")
    query_parser.add_argument("data_dir", help="folder of Parquet tables")
    query_parser.add_argument(
        "--out", help="write the whole result here instead of showing its start"
    )
    query_parser.set_defaults(command=_cmd_query)

    subparsers.add_parser("list", help="describe the queries").set_defaults(
        command=_cmd_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (PySparkException, OSError, ValueError) as error:
        raise SystemExit(f"titlebook: {error}") from error
