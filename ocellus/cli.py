"""Command-line entry point for running jobs: ``python -m ocellus <job> <folder> [options]``."""

from __future__ import annotations

import inspect
import pkgutil
from argparse import SUPPRESS, ArgumentParser, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from importlib import import_module

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

import ocellus
from ocellus.session import build_session
from ocellus.sources.exports import open_store
from ocellus.sources.warehouse import Warehouse
from ocellus.streaming import ingest, journeys, totals
from ocellus.streaming.runner import run_available_now, read_feed

JOB_PACKAGES = (
    "analytics",
    "changes",
    "learning",
    "listings",
    "plans",
    "quality",
    "reports",
    "sources",
)

# Maps each streaming job to its input feeds.
STREAMS = {
    ingest.ingest_purchases: ["buys_details"],
    ingest.maintain_catalogue: ["change_log"],
    totals.track_brand_sales: ["buys_details"],
    totals.track_payment_usage: ["buys_details"],
    totals.track_stock: ["supplies_details", "buys_details"],
    totals.close_days: ["buys_details"],
    journeys.track_episodes: ["buys_details"],
    journeys.match_prescriptions: ["prescriptions", "buys_details"],
}

# Option parsers, keyed by the type annotation of the job parameter.
_ARGUMENT_PARSERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "str | None": str,
    "int": int,
    "int | None": lambda value: None if value == "all" else int(value),
    "float": float,
    "Decimal": Decimal,
    "date": lambda value: (
        date.today() if value == "today" else date.fromisoformat(value)
    ),
    "date | None": lambda value: (
        None if value == "today" else date.fromisoformat(value)
    ),
    "bool": lambda value: bool(("no", "yes").index(value)),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``JOB_PACKAGES`` that require only ``spark`` and ``source`` and return a DataFrame."""
    packages = [import_module(f"ocellus.{name}") for name in JOB_PACKAGES]
    module_infos = [
        info
        for package in packages
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    modules = [import_module(info.name) for info in module_infos]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


def _run_batch(
    job: Callable[..., DataFrame], source: str, save: str | None, show: int, **options
) -> None:
    result_df = job(build_session(), source, **options)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(show, truncate=False)


def _run_stream(
    job: Callable[..., DataStreamWriter],
    inbox: str,
    output: str,
    every: str | None,
    files_per_batch: int | None,
    source: str | None = None,
    **options,
) -> None:
    spark = build_session()
    feed_dfs = [
        read_feed(spark, f"{inbox}/{feed}", feed, files_per_batch)
        for feed in STREAMS[job]
    ]
    if source:
        options["store"] = open_store(spark, source)
    writer = job(*feed_dfs, warehouse=Warehouse(spark, output), **options)
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        run_available_now(writer)


def _add_batch_arguments(command: ArgumentParser, job: Callable) -> None:
    command.set_defaults(run=_run_batch, job=job)
    command.add_argument("source", help="the folder that holds the exports")
    command.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    command.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="otherwise print this many rows",
    )


def _add_stream_arguments(command: ArgumentParser, job: Callable) -> None:
    command.set_defaults(run=_run_stream, job=job)
    command.add_argument(
        "inbox",
        help=f"the folder below which files arrive, in {' and '.join(STREAMS[job])}",
    )
    command.add_argument(
        "--output", required=True, help="the warehouse for results and progress"
    )
    command.add_argument(
        "--every",
        help="keep running, with a batch at this interval; by default catch up and stop",
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        help="read at most this many files of a feed at a time",
    )
    if "store" in inspect.signature(job).parameters:
        command.add_argument(
            "--source",
            required=True,
            help="the folder that holds the exports to look rows up in",
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ocellus", description=ocellus.__doc__)
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="job")
    for job in sorted(
        [*discover_jobs().values(), *STREAMS], key=lambda job: job.__name__
    ):
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job.__name__,
            help=_escape_help(description.splitlines()[0]),
            description=description,
            formatter_class=RawTextHelpFormatter,
        )
        add_arguments = (
            _add_stream_arguments if job in STREAMS else _add_batch_arguments
        )
        add_arguments(command, job)
        for parameter in inspect.signature(job).parameters.values():
            if parse_value := _ARGUMENT_PARSERS.get(parameter.annotation):
                option = f"--{parameter.name.replace('_', '-')}"
                help_text = _escape_help(f"default: {parameter.default}")
                command.add_argument(
                    option, type=parse_value, default=SUPPRESS, help=help_text
                )
    return parser


def _escape_help(help_text: str) -> str:
    return help_text.replace("%", "%%")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    run = options.pop("run")
    run(**options)
