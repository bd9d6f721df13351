"""Split multiline CSV files at record boundaries so that multiple tasks can read them in parallel.

A line with an odd number of quotes toggles the quote state (a "flip"). Counting the flips in each input split
therefore shows which splits start or end mid-record. A record that spans splits is a boundary record (a "seam"):

    split        1              2              3
          |==========....|...=========..|.....=========|
            complete  seam   complete  seam   complete

Each task writes its complete records unchanged. Only the lines of boundary records are shuffled for reassembly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.files import SharedPath
from wardline.sources.scratch import materialize, create_scratch_folder

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
# `monotonically_increasing_id` starts each task's IDs at a multiple of this value.
_IDS_PER_TASK = 2**33


def split_at_record_boundaries(
    source: SharedPath, delimiter: str, line_sep: str
) -> str | None:
    """Copy a CSV file or directory to scratch space as gzipped part files that each start with the header.

    Return the output directory, or None if the headers are invalid or inconsistent, or if a misplaced or
    unclosed quote makes record boundaries ambiguous.
    """
    spark = _create_fixed_split_session(source.spark)
    lines_df = spark.read.text(str(source), lineSep=line_sep).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS position",
        "value",
    )
    header = lines_df.filter("start = 0").first()
    if (
        header is None
        or max(header.value, default="") <= " "
        or header.value.count('"') % 2
    ):
        return None
    splits_df = materialize(_summarize_splits(lines_df, header.value, delimiter))
    if not splits_df.filter("NOT sound").isEmpty():
        return None

    data_df = lines_df.join(F.broadcast(splits_df), ["file", "start"]).filter(
        "start > 0 OR position > first_line"
    )
    data_df = data_df.withColumn("seam", _boundary_record_id())
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "position", "value")))[
        "value"
    ]
    boundary_df = (
        data_df.filter("seam IS NOT NULL")
        .groupBy("file", "seam")
        .agg(F.concat_ws(line_sep, sorted_lines).alias("value"))
    )
    records_df = (
        data_df.filter("seam IS NULL")
        .select("value")
        .union(boundary_df.select("value"))
    )

    header_prefix = F.when(
        F.monotonically_increasing_id() % _IDS_PER_TASK == 0, header.value
    )
    writer = records_df.select(
        F.concat_ws(line_sep, header_prefix, "value")
    ).write.option("maxRecordsPerFile", 0)
    output_path = f"{create_scratch_folder(spark)}/parts"
    writer.text(output_path, compression="gzip", lineSep=line_sep)
    return output_path


def _create_fixed_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config whose input splits stay stable across scans, even if executors change."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set(
        _MIN_PARTITIONS_SETTING,
        spark.conf.get(
            _MIN_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
        ),
    )
    return session


def _summarize_splits(lines_df: DataFrame, header: str, delimiter: str) -> DataFrame:
    """Summarize the quote state of each input split.

    Each row has the positions of the split's first line and first and last flip, the cumulative flip counts at
    its start (`before`) and end (`after`), and whether its header and quoting are valid (`sound`).
    """
    flagged_df = lines_df.select(
        "file",
        "start",
        "position",
        F.expr(
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flip"""
        ),
        (F.col("value") == header).alias("is_header"),
        _is_well_quoted(F.col("value"), delimiter).alias("fits_outside"),
        _is_well_quoted(F.concat(F.lit('"'), "value"), delimiter).alias("fits_inside"),
    )
    is_flipped = F.expr(
        "(sum(flip) OVER (PARTITION BY file, start ORDER BY position) - flip) % 2 = 1"
    )
    summary_df = (
        flagged_df.withColumn("flipped", is_flipped)
        .groupBy("file", "start")
        .agg(
            F.expr("sum(flip) AS flips"),
            F.expr("min(position) AS first_line"),
            F.expr("min(position) FILTER (WHERE flip = 1) AS first_flip"),
            F.expr("max(position) FILTER (WHERE flip = 1) AS last_flip"),
            F.expr("min_by(is_header, position) AS has_header"),
            F.expr("every(IF(flipped, fits_inside, fits_outside)) AS fits_outside"),
            F.expr("every(IF(flipped, fits_outside, fits_inside)) AS fits_inside"),
        )
    )
    is_valid_sql = """IF(before % 2 = 1, fits_inside, fits_outside)
        AND (start > 0 OR has_header)
        AND sum(flips) OVER (PARTITION BY file) % 2 = 0"""
    return (
        summary_df.withColumn(
            "after", F.expr("sum(flips) OVER (PARTITION BY file ORDER BY start)")
        )
        .withColumn("before", F.expr("after - flips"))
        .selectExpr(
            "file",
            "start",
            "first_line",
            "first_flip",
            "last_flip",
            "before",
            "after",
            f"{is_valid_sql} AS sound",
        )
    )


def _boundary_record_id() -> Column:
    """Return the ordinal of the flip that opens a line's record if that record spans splits, otherwise null."""
    return F.expr("""CASE
        WHEN before % 2 = 1 AND (first_flip IS NULL OR position <= first_flip) THEN before
        WHEN after % 2 = 1 AND position >= last_flip THEN after
    END""")


def _is_well_quoted(line: Column, delimiter: str) -> Column:
    """Check that each quote opens a field, closes one or is escaped by doubling. The last field may be unclosed."""
    escaped_sep = rf"\x{{{ord(delimiter):x}}}"
    open_quoted = r'"[^"]*+(?:""[^"]*+)*+'
    unquoted = rf'[^"\r\n{escaped_sep}]*+'
    return line.rlike(
        rf'\A(?:(?:{open_quoted}"|{unquoted}){escaped_sep})*+(?:{open_quoted}"?|{unquoted})\z'
    )
