"""Read and write CSV extracts: UTF-8, a header row, comma delimiters, doubled-quote escaping, empty fields as null."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.files import SharedPath
from wardline.sources.record_parts import split_at_record_boundaries
from wardline.sources.scratch import has_shared_folder, scratch_scope

logger = logging.getLogger(__name__)

# Spark's defaults would treat backslashes as escapes and trim whitespace on write.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {**CSV_DIALECT, "multiLine": True}
# Fail if a part file's header does not match the schema, instead of loading values into the wrong columns.
HEADER_CHECK_OPTIONS = {"enforceSchema": False}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Compressed or multiline part files are not splittable, so cap their size to limit the work per read task.
ROWS_PER_PART = 100_000
# Reader options that affect how lines and quoted values are parsed.
_LINE_OPTIONS = frozenset(
    {"multiline", "linesep", "quote", "escape", "encoding", "charset"}
)
# Reader options that behave the same whether a file is read whole or split into part files.
_CELL_OPTIONS = frozenset({"sep", "delimiter", "mode", "inferschema", "nullvalue"})
# Scanning for multiline records is only worthwhile if the file would produce more splits than this.
_MIN_SPLITS = 2


def read_extract(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """Read a CSV file or a folder of part files, taking column names from the header.

    All columns are read as strings, because schema inference would turn the id 007 into 7. `options` override
    Spark's CSV reader options, for example `sep=";"` or `inferSchema=True`.

    A file with multiline values must be read by a single task. Files large enough to split are therefore first
    scanned in parallel to check that each line is a complete record. Passing `multiLine` skips that scan.
    Use `open_extract` to read multiline files in parallel.

    A record with too many or too few fields fails the read. `mode="PERMISSIVE"` truncates or pads it instead.
    """
    source, options = SharedPath(spark, path), {
        name.lower(): value for name, value in options.items()
    }
    if _should_split(source, options):
        if _has_single_line_records(source, _get_separator(options)):
            return _read(source, options, by_line=True)
        logger.warning(
            "%s seems to hold line breaks in values, so each of its files is read by one task.",
            source,
        )
    return _read(source, options)


@contextmanager
def open_extract(
    spark: SparkSession, path: str, **options: str | bool
) -> Iterator[DataFrame]:
    """Yield the same rows as `read_extract`, reading large files in parallel even if they have multiline values.

    A multiline file larger than `spark.sql.files.maxPartitionBytes` is first split at record boundaries. The part
    files are kept in scratch space until the context exits, so the DataFrame is only valid inside the block.
    """
    source, options = SharedPath(spark, path), {
        name.lower(): value for name, value in options.items()
    }
    if _exceeds_max_partition_bytes(source) and _is_gzipped(spark.read.text(path)):
        logger.warning(
            "%s is gzipped, so each of its files is read by one task. Deliver it in smaller parts.",
            source,
        )
    if not _should_copy_in_parts(source, options):
        yield read_extract(spark, path, **options)
    elif _has_single_line_records(source, _get_separator(options)):
        yield _read(source, options, by_line=True)
    else:
        with scratch_scope(spark):
            parts_path = split_at_record_boundaries(
                source, _get_separator(options), _detect_line_ending(source)
            )
            yield read_extract(spark, parts_path or path, **options)


def write_extract(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a DataFrame as a folder of CSV part files readable by `read_extract`, overwriting existing output.

    Each part file has at most `ROWS_PER_PART` rows. Raw records repeat the same keys in every nested value, so
    `compression="gzip"` greatly reduces their size.
    """
    writer = df.write.mode("overwrite").options(**CSV_DIALECT, compression=compression)
    writer = writer.option("maxRecordsPerFile", ROWS_PER_PART)
    writer.options(
        timestampNTZFormat=_TIME_FORMAT,
        timestampFormat=f"{_TIME_FORMAT}XXX",
        timeZone="UTC",
    ).csv(path)


def _read(
    source: SharedPath, options: dict[str, str | bool], by_line: bool = False
) -> DataFrame:
    reader = source.spark.read.options(**CSV_READ_OPTIONS, mode="FAILFAST")
    if source.is_folder():
        reader = reader.options(**HEADER_CHECK_OPTIONS)
    if by_line:
        reader = reader.option("multiLine", False)
    # Set CRLF explicitly, because Spark's auto-detection would also normalize it to LF inside values.
    elif _detect_line_ending(source) == "\r\n":
        reader = reader.option("lineSep", "\r\n")
    return reader.options(**options).csv(str(source))


def _get_separator(options: dict[str, str | bool]) -> str:
    return str(options.get("sep", options.get("delimiter", ",")))


def _detect_line_ending(source: SharedPath) -> str:
    head_lines = source.spark.read.text(str(source), lineSep="\n").head(1)
    return "\r\n" if any(line.value.endswith("\r") for line in head_lines) else "\n"


def _exceeds_max_partition_bytes(source: SharedPath) -> bool:
    return (
        source.largest_file()
        > source.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )


def _should_copy_in_parts(source: SharedPath, options: dict[str, str | bool]) -> bool:
    """Return whether copying into part files is worthwhile and lossless. A copy would drop partition columns."""
    if not (
        _CELL_OPTIONS.issuperset(options)
        and _exceeds_max_partition_bytes(source)
        and has_shared_folder(source.spark)
    ):
        return False
    return _should_split(source, options) and source.spark.read.text(
        str(source)
    ).columns == ["value"]


def _should_split(source: SharedPath, options: dict[str, str | bool]) -> bool:
    """Return whether any file is splittable and large enough to benefit from multiple tasks."""
    if len(_get_separator(options)) != 1 or not _LINE_OPTIONS.isdisjoint(options):
        return False
    lines_df = source.spark.read.text(str(source))
    if (
        source.largest_file() * lines_df.rdd.getNumPartitions()
        <= _MIN_SPLITS * source.size()
    ):
        return False
    return not _is_gzipped(lines_df)


def _is_gzipped(lines_df: DataFrame) -> bool:
    return all(name.endswith(".gz") for name in lines_df.inputFiles())


def _has_single_line_records(source: SharedPath, separator: str) -> bool:
    """Return whether every line is guaranteed to be exactly one record."""
    sep_pattern = rf"\x{{{ord(separator):x}}}"
    unquoted = F.regexp_replace(
        "value",
        rf'"(?<![^{sep_pattern}]")[^"]*+(?:""[^"]*+)*+"(?![^{sep_pattern}])',
        "",
    )
    # Also flag whitespace-only records, which Spark's single-line reader would skip.
    is_ambiguous = F.col("value").contains('"') & unquoted.contains('"') | F.col(
        "value"
    ).rlike(r"\A[\x00-\x20]++\z")
    return source.spark.read.text(str(source)).filter(is_ambiguous).isEmpty()
