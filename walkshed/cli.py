"""Command-line interface with one subcommand per job and options for the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from itertools import islice
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from walkshed.config import Box, Rules
from walkshed.jobs import JOBS, JOBS_BY_CATEGORY, Job
from walkshed.operators.checks import ChecksFailed
from walkshed.plans.loads.release_diff import diff_releases
from walkshed.plans.marts.releases import get_mart_releases, release_mart
from walkshed.session import get_session
from walkshed.sources.point_store import PointStore
from walkshed.sources.published import PublishedFolder
from walkshed.sources.reader import TABLE_WILDCARD
from walkshed.sources.releases import ReleaseRefused
from walkshed.sources.schemas import SCHEMAS
from walkshed.sources.scratch import scratch_scope
from walkshed.sources.table import Table
from walkshed.streaming.raw_files import follow_raw_files


def _rules_file(path: str) -> Rules:
    try:
        return Rules.from_json(Path(path).read_text())
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _table_location(text: str) -> tuple[str, str]:
    table, _, location = text.partition("=")
    if table not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=LOCATION with one of {', '.join(SCHEMAS)}"
        )
    return table, location


# Job parameters that map to a single CLI option.
_OPTIONS: dict[str, dict[str, Any]] = {
    "rules": dict(
        type=_rules_file, metavar="FILE", help="JSON file of scoring rules to change"
    ),
    "strict": dict(action="store_true", help="exit with status 1 if a check fails"),
    "select": dict(
        nargs="+", metavar="PATTERN", help="checks to run, like gyms.* or *.unique"
    ),
    "market_ids": dict(nargs="+", type=int, metavar="ID", help="markets to build"),
    "mart_table": dict(
        metavar="PATH", help="a stored mart to read instead of building one"
    ),
    "keep_gyms": dict(
        action="store_true", help="store the gyms too, for the first refresh"
    ),
    "metric": dict(help="mart column that colours the map"),
    "show_gyms": dict(
        action=argparse.BooleanOptionalAction, help="write the gym markers"
    ),
    "hide_oversized": dict(
        action="store_true", help="leave out the ids in excluded_areas"
    ),
    "count": dict(type=int, help="how many to list, pick or form"),
    "tolerance": dict(
        type=float, metavar="DEGREES", help="greatest error of a thinned outline"
    ),
    "as_of": dict(
        type=datetime.fromisoformat, required=True, help="the moment, in UTC"
    ),
    "retention_days": dict(
        type=int, metavar="DAYS", help="how long revisions are kept"
    ),
    "days": dict(
        nargs="+", type=date.fromisoformat, metavar="DAY", help="days to check"
    ),
    "first_day": dict(
        type=date.fromisoformat, metavar="DAY", help="first daily run to fill in"
    ),
    "last_day": dict(
        type=date.fromisoformat, metavar="DAY", help="last daily run to fill in"
    ),
    "batches": dict(
        type=int, metavar="N", help="in how many steps to commit the markets"
    ),
    "zooms": dict(
        nargs="+", type=int, metavar="LEVEL", help="zoom levels of the tiles"
    ),
    "database": dict(help="catalog database in which to name what is published"),
    "buckets": dict(type=int, metavar="N", help="buckets of each stored table"),
    "first_release": dict(
        type=datetime.fromisoformat, metavar="MOMENT", help="its time, in UTC"
    ),
}
# Dataclass job parameters. Each option overrides one field of the parameter's default value.
_FIELD_OPTIONS: dict[str, dict[str, dict[str, Any]]] = {
    "region": {
        "state": dict(help="two-letter state of the areas"),
        "county": dict(help="county name of the areas"),
        "box": dict(
            nargs=4, type=float, metavar=Box._fields, help="box around the places"
        ),
    },
    "filters": {
        "tiers": dict(nargs="*", metavar="TIER", help="tiers to show"),
        "min_population": dict(type=int, metavar="N", help="fewest residents to show"),
        "max_miles": dict(
            type=float, metavar="MILES", help="greatest distance to a gym to show"
        ),
        "excluded_ids": dict(
            nargs="*", metavar="ID", help="areas to hide, if not the water areas"
        ),
    },
    "pace": {
        "every": dict(
            metavar="INTERVAL", help="keep running, with a batch every '1 minute'"
        ),
        "files_per_batch": dict(type=int, metavar="N", help="most files in one batch"),
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is given."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("walkshed").setLevel(logging.INFO)
    if options["command"] == "list":
        print(_format_job_list())
        return 0
    spark = spark or get_session(options.get("master"))
    try:
        with scratch_scope():
            options.get("handler", _run)(spark, options)
    except ChecksFailed as exc:
        print(f"Checks {exc}", file=sys.stderr)
        return 1
    except (FileNotFoundError, ReleaseRefused) as exc:
        print(exc, file=sys.stderr)
        return 2
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "walkshed", description="Gym access and site selection."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )

    subparsers.add_parser("list", help="list the jobs; each is a command")
    _add_utility_commands(partial(subparsers.add_parser, parents=[common_parser]))

    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            description=_description(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--source", required=True, help="source folder, or catalog:DATABASE"
        )
        subparser.add_argument(
            "--table",
            dest="tables",
            action="append",
            type=_table_location,
            metavar="TABLE=LOCATION",
            help="a path or catalog:NAME for one source table that lies elsewhere",
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required="output_dir" in _get_optional_parameters(job),
            help="folder for the job's tables, and for its result under results/",
        )
        for parameter in sorted(_get_optional_parameters(job).keys() - {"output_dir"}):
            option_specs = _FIELD_OPTIONS.get(parameter) or {
                parameter: _OPTIONS[parameter]
            }
            for option, spec in option_specs.items():
                subparser.add_argument(f"--{option.replace('_', '-')}", **spec)
    return parser


def _add_utility_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    """Register subcommands that operate on stored tables and raw files instead of source tables."""

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> Callable[..., argparse.Action]:
        subparser = add_parser(name, help=summary, argument_default=argparse.SUPPRESS)
        subparser.set_defaults(handler=handler)
        return subparser.add_argument

    timestamp_spec = dict(type=datetime.fromisoformat, metavar="MOMENT", required=True)

    add_arg = add_command("table", _maintain, "look after a stored table")
    add_arg("action", choices=["show", "describe", "restore", "compact", "unused"])
    add_arg("path", help="the table's folder")
    add_arg(
        "--version",
        type=int,
        default=None,
        help="default: newest, or to restore, previous",
    )

    add_release_arg = add_command(
        "release", _release, "release a stored mart to its clients"
    )
    add_release_arg(
        "--mart-table", required=True, metavar="PATH", help="the stored mart"
    )
    add_restore_arg = add_command(
        "restore", _release, "release the mart of an earlier moment again"
    )
    add_restore_arg(
        "--as-of", **timestamp_spec, help="the moment whose mart comes back, in UTC"
    )
    for add_arg in add_release_arg, add_restore_arg:
        add_arg("--output", required=True, help="the folder that holds released_mart")
        add_arg("--at", **timestamp_spec, help="the moment of this release, in UTC")
        add_arg("--database", **_OPTIONS["database"])

    add_arg = add_command(
        "recover", _recover, "finish a stopped switch of a published folder"
    )
    add_arg("path", help="the published folder")

    add_arg = add_command("follow", _follow, "load raw JSON-lines files as they land")
    add_arg("folder", help="where the files land")
    add_arg(
        "--output",
        required=True,
        help="folder for the tables and the stream's progress",
    )
    for name, spec in _FIELD_OPTIONS["pace"].items():
        add_arg(f"--{name.replace('_', '-')}", **spec)

    add_arg = add_command(
        "diff", _diff, "turn two whole releases of places into feed lines"
    )
    add_arg("old", help="path or catalog:NAME of the earlier release")
    add_arg("new", help="path or catalog:NAME of the later release")
    add_arg("--at", **timestamp_spec, help="the time of the later release, in UTC")
    add_arg("--output", required=True, help="folder for place_feed.parquet")

    add_arg = add_command("box", _box, "read one box from a store of places")
    add_arg("path", help="the store's folder")
    add_arg("--box", **_FIELD_OPTIONS["region"]["box"], required=True)
    add_arg("--output", help="new folder for the rows")


def job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    """Convert parsed CLI options into keyword arguments for the job."""
    overrides = {
        name: tuple(v) if isinstance(v, list) else v for name, v in options.items()
    }
    if "box" in overrides:
        overrides["box"] = Box(*overrides["box"])
    kwargs = {}
    for name, default in _get_optional_parameters(job).items():
        if name in _FIELD_OPTIONS:
            fields = {
                field: overrides[field]
                for field in _FIELD_OPTIONS[name]
                if field in overrides
            }
            kwargs[name] = replace(default, **fields)
        elif name in overrides:
            kwargs[name] = overrides[name]
    return kwargs


def _description(job: Job) -> str:
    return inspect.getdoc(job).replace("``", "")


def _format_job_list() -> str:
    lines = []
    for category, jobs in JOBS_BY_CATEGORY.items():
        lines.append(category)
        lines += (
            f"  {job.__name__:33}{_description(job).splitlines()[0]}" for job in jobs
        )
    return "\n".join(lines)


def _get_optional_parameters(job: Job) -> dict[str, Any]:
    """Return the job's optional parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _run(spark: SparkSession, options: dict[str, Any]) -> None:
    job = JOBS[options["command"]]
    sources = {TABLE_WILDCARD: options["source"], **dict(options.get("tables", []))}
    result_df = job(spark, sources, **job_arguments(job, options))
    if "output_dir" in options:
        result_df = (
            Table(spark, f"{options['output_dir']}/results", job.__name__)
            .replace(result_df)
            .read()
        )
    result_df.show(options["show"])


def _release(spark: SparkSession, options: dict[str, Any]) -> None:
    releases = get_mart_releases(spark, options["output"], options.get("database"))
    if "as_of" in options:
        releases.restore(options["as_of"], options["at"])
    else:
        release_mart(releases, Table(spark, options["mart_table"]), options["at"])
    for release in islice(releases, options["show"]):
        print(f"released {release.released_at}  {release.edition}")
    for folder in releases.expired_folders(options["at"]):
        print(f"expired  {folder}")


def _recover(spark: SparkSession, options: dict[str, Any]) -> None:
    parent, _, name = options["path"].rstrip("/").rpartition("/")
    PublishedFolder(spark, parent or ".", name).recover()


def _follow(spark: SparkSession, options: dict[str, Any]) -> None:
    kwargs = job_arguments(follow_raw_files, options)
    follow_raw_files(spark, options["folder"], options["output"], **kwargs)


def _diff(spark: SparkSession, options: dict[str, Any]) -> None:
    changes_df = diff_releases(
        spark, *(options[name] for name in ("old", "new", "at", "output"))
    )
    changes_df.show(options["show"])


def _box(spark: SparkSession, options: dict[str, Any]) -> None:
    places_df = PointStore(Table(spark, options["path"])).read(Box(*options["box"]))
    if "output" in options:
        places_df.write.parquet(options["output"])
    places_df.show(options["show"])


def _maintain(spark: SparkSession, options: dict[str, Any]) -> None:
    table = Table(spark, options["path"])
    version = options["version"]
    if options["action"] == "show":
        table.read(version).show(options["show"])
        return
    if options["action"] == "unused":
        for folder in table.unused_folders():
            print(f"{table.path}/{folder}")
        return
    if options["action"] == "restore":
        version = table.restore(version or table.version - 1).version
    elif options["action"] == "compact":
        version = table.compact().version
    manifest = table.manifest(version)
    print(
        f"version {version or table.version} of {table.version}, notes {manifest.notes}"
    )
    for kind, folders in (("rows", manifest.folders), ("patch", manifest.patches)):
        for folder in folders:
            print(f"{kind:6}{table.path}/{folder}")
