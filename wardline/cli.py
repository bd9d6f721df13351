"""Command-line interface to load, derive, refresh and export tables, and to run batch or streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardline.definitions import NARROW_COMORBIDITIES, DEFAULT_DEFINITIONS, Definitions
from wardline.jobs import BATCH_JOBS, STREAM_JOBS
from wardline.plans.bronze import DEFAULT_MANIFEST, export_tables, ingest_extracts
from wardline.plans.layers import SILVER_TABLES, Layers, load_definitions
from wardline.plans.outside_extracts import read_numbered_lines
from wardline.plans.refresh import refresh
from wardline.plans.silver import silver_layer_build
from wardline.session import build_session
from wardline.sharing.erasure import erase_patients
from wardline.sources.extracts import read_extract
from wardline.sources.raw import BRONZE_PREFIX
from wardline.sources.scratch import materialize
from wardline.sources.store import MissingInputError, TableStore
from wardline.streaming.base import StreamSettings

logger = logging.getLogger("wardline")

MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result, and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for command, jobs in (("run", BATCH_JOBS), ("stream", STREAM_JOBS)):
            for name, job in jobs.items():
                print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        options.action(spark, options).show(MAX_DISPLAY_ROWS, truncate=False)
    except MissingInputError as error:
        logger.error("%s", error)
        return 1
    return 0


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV extracts as raw tables."""
    csv_options = dict(options.csv_option)
    return ingest_extracts(
        spark,
        options.extracts,
        options.store,
        options.manifest,
        csv_options,
        options.typed_times,
    )


def _ingest_lines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV files from external sites as unparsed lines, for scan_csv_extracts and infer_csv_schema."""
    lines = read_numbered_lines(spark, options.extracts)
    return (
        TableStore(spark, options.store)
        .replace(f"{BRONZE_PREFIX}extract_lines", lines)
        .groupBy("file_name")
        .count()
    )


def _derive(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the derived tables of a store from its raw tables."""
    return silver_layer_build(
        spark, options.store, options.store, _resolve_definitions(spark, options)
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV extracts and rebuild all derived tables."""
    ingest_args = (
        options.extracts,
        options.store,
        options.manifest,
        dict(options.csv_option),
    )
    return refresh(
        spark,
        *ingest_args,
        _resolve_definitions(spark, options),
        typed_times=options.typed_times,
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Dump stored tables as CSV for inspection."""
    return export_tables(
        spark, options.store, options.output, options.prefix, options.compression
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Delete patients, their linked records and all data derived from them from a store."""
    return erase_patients(spark, options.store, read_extract(spark, options.request))


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a batch job and write its result to a table named after the job."""
    job = BATCH_JOBS[options.job]
    writes_tables = "destination" in inspect.signature(job).parameters
    result = (
        job(spark, options.store, options.output)
        if writes_tables
        else job(spark, options.store)
    )
    if options.job in SILVER_TABLES.values():
        return result
    return TableStore(spark, options.output).replace(options.job, result)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job, resuming from its checkpoint."""
    job_class = STREAM_JOBS[options.job]
    if job_class.needs_stays and not options.store:
        raise MissingInputError(f"{options.job} needs --store, for the stays.")
    settings = StreamSettings(
        options.inbox,
        options.output,
        options.format,
        options.files_per_batch,
        options.partition_days,
        options.buckets,
    )
    layers = Layers.open(spark, options.store) if options.store else None
    # Snapshot the stays, because the next refresh overwrites the stored table while the stream is running.
    static_inputs = [materialize(layers.weighed_stays)] if job_class.needs_stays else []
    job = job_class(
        spark,
        settings,
        *static_inputs,
        definitions=layers.definitions if layers else DEFAULT_DEFINITIONS,
    )
    job.start(options.every).awaitTermination()
    return job.result()


def _resolve_definitions(
    spark: SparkSession, options: argparse.Namespace
) -> Definitions:
    overrides = (
        {"comorbidities": NARROW_COMORBIDITIES} if options.narrow_comorbidities else {}
    )
    return replace(
        options.definitions or load_definitions(TableStore(spark, options.store)),
        **overrides,
    )


def _json_file_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    def parse_file(path: str) -> object:
        try:
            return parse(Path(path).read_text("utf-8"))
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_file


def _parse_name_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not started by spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the batch and streaming jobs.")

    def add_command(name: str, action: Callable, *argument_adders: Callable) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_arguments in argument_adders:
            add_arguments(subparser)

    store_arg = _make_argument_adder(
        "store", help="the folder of the raw and derived tables"
    )
    output_arg = _make_argument_adder("output", help="the folder to write to")
    prefix_arg = _make_argument_adder(
        "--prefix", default=BRONZE_PREFIX, help="export the tables whose names start so"
    )
    compression_arg = _make_argument_adder(
        "--compression",
        choices=("none", "gzip"),
        default="none",
        help="of the CSV parts",
    )
    make_job_arg = partial(
        _make_argument_adder, "job", metavar="job", help="a name from 'wardline list'"
    )

    add_command(
        "refresh",
        _refresh,
        _add_extract_arguments,
        store_arg,
        _add_definition_arguments,
    )
    add_command("ingest", _ingest, _add_extract_arguments, store_arg)
    add_command(
        "ingest-lines",
        _ingest_lines,
        _make_argument_adder("extracts", help="the folder of the files"),
        store_arg,
    )
    add_command("derive", _derive, store_arg, _add_definition_arguments)
    add_command("export", _export, store_arg, output_arg, prefix_arg, compression_arg)
    add_command(
        "erase",
        _erase,
        store_arg,
        _make_argument_adder("request", help="a CSV file with the column patient_id"),
    )
    add_command("run", _run, make_job_arg(choices=BATCH_JOBS), store_arg, output_arg)
    add_command(
        "stream",
        _stream,
        make_job_arg(choices=STREAM_JOBS),
        _add_stream_arguments,
        output_arg,
    )
    return parser


def _make_argument_adder(
    name: str, **details: object
) -> Callable[[argparse.ArgumentParser], object]:
    return lambda parser: parser.add_argument(name, **details)


def _add_extract_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("extracts", help="the folder of the CSV extracts")
    parser.add_argument(
        "--manifest",
        type=_json_file_type(json.loads),
        default=DEFAULT_MANIFEST,
        help="a JSON file that maps table names to file names",
    )
    parser.add_argument(
        "--csv-option",
        type=_parse_name_value,
        action="append",
        default=[],
        help="NAME=VALUE for Spark's CSV reader",
    )
    parser.add_argument(
        "--typed-times",
        action="store_true",
        help="store times as instants, to be exported in UTC",
    )


def _add_definition_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--definitions",
        type=_json_file_type(Definitions.from_json),
        help="a JSON file with other item ids, diagnosis prefixes, spans or thresholds; by default the store's own",
    )
    parser.add_argument(
        "--narrow-comorbidities",
        action="store_true",
        help="use no lists or ranges of ICD prefixes",
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "inbox", help="the folder with one subfolder of arriving files per raw table"
    )
    parser.add_argument(
        "--store", help="the store to take the stays and the definitions from"
    )
    parser.add_argument(
        "--every",
        help="look for files at this interval, such as '1 minute'; by default only once",
    )
    parser.add_argument(
        "--format", choices=("parquet", "csv"), default=StreamSettings.file_format
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files of one table that a batch takes",
    )
    parser.add_argument(
        "--partition-days", type=int, default=StreamSettings.partition_days
    )
    parser.add_argument("--buckets", type=int, default=StreamSettings.buckets)
