"""Read CSV files into a DataFrame of numbered lines.

Every line reader returns ``file_id``, ``file_name``, ``line_no`` (the header is line 1) and ``line`` without its
terminator, which is LF, CRLF or, at the end of a file read from a directory, a lone CR. Each row also includes its
file's ``header`` as an array of names, and the columns from ``parse_header_layout``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillcast.functions.csv_text import parse_header_layout, header_names
from tillcast.operators.joins import Lookup
from tillcast.schema import CSV_LINE_KEY, SALE_FIELDS, require_columns
from tillcast.session import get_int_setting, get_shuffle_partitions
from tillcast.sources.folders import folder_depth, resolve_hadoop_path
from tillcast.sources.scratch import (
    create_scratch_folder,
    materialize,
    stage_and_measure,
)
from tillcast.sources.tables import repartition_if_small, read_table

# A file name in this format contains the file ID. For other files, the ID is a hash of the relative path.
EXPORT_NAME = "export-{}.csv"
EXPORT_NAME_PATTERN = r"\Aexport-(0|-?[1-9][0-9]*)\.csv\z"

# Files up to this size are read whole. Larger files are read in parallel as input splits.
WHOLE_FILE_BYTES_SETTING = "spark.tillcast.wholeFileBytes"
WHOLE_FILE_BYTES = 8 * 1024 * 1024

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LINE_COLUMNS = (
    "file_id",
    "file_name",
    "line_no",
    "line",
    "header",
    "width",
    "offsets",
    "extra_offsets",
)


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived exports, one row per file."""
    exports_df = read_table(spark, data_dir, "sale_exports")
    require_columns(
        exports_df, ["file_id", "file_name", "content"], "the archive of exports"
    )
    return repartition_if_small(exports_df)


def unpack_exports(exports_df: DataFrame, output_dir: str | None = None) -> str:
    """Write archived exports as CSV files from the executors, and return the output directory.

    Spark's writers cannot set file names, so tasks write through Arrow. Task retries are idempotent.
    """
    spark = exports_df.sparkSession
    output_dir = output_dir or create_scratch_folder(spark)
    fs, hadoop_path = resolve_hadoop_path(spark, output_dir)
    fs.mkdirs(hadoop_path)
    uri = re.sub(
        r"\As3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["content"], strict=True
            ):
                with arrow_fs.open_output_stream(
                    f"{root}/{EXPORT_NAME.format(file_id)}"
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_id"])

    # Append CRLF to an unterminated last line so that a trailing CR is not read as a line terminator.
    content = F.col("content")
    terminated_content = F.when(content.endswith("\n"), content).otherwise(
        F.concat(content, F.lit("\r\n"))
    )
    files_df = exports_df.filter(content != "").select(
        "file_id", terminated_content.alias("content")
    )
    files_df.mapInArrow(write_files, "file_id bigint").count()
    return output_dir


def explode_export_lines(exports_df: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per line."""
    lines = F.split(F.replace("content", F.lit("\r\n"), F.lit("\n")), "\n")
    files_df = exports_df.filter(F.col("content") != "").withColumn("lines", lines)
    return (
        _with_header(
            files_df, F.regexp_replace(F.col("lines")[0], rf"\A{BYTE_ORDER_MARK}", "")
        )
        .select("*", F.posexplode_outer("lines").alias("lines_before", "line"))
        .withColumn("line_no", F.col("lines_before") + 1)
        .select(*LINE_COLUMNS)
    )


def read_archived_lines(exports_df: DataFrame) -> DataFrame:
    """Return the lines of the archived exports, repartitioning those from large files for parallelism."""
    spark = exports_df.sparkSession
    is_small = F.octet_length("content") <= _whole_file_bytes(spark)
    large_file_lines_df = explode_export_lines(
        exports_df.filter(~is_small)
    ).repartition(get_shuffle_partitions(spark), *CSV_LINE_KEY)
    return explode_export_lines(exports_df.filter(is_small)).unionByName(
        large_file_lines_df
    )


def read_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file or of every file in a directory."""
    files_df = spark.read.load(path, format="binaryFile")
    is_small = _is_small_plain_file(spark)
    metadata_columns = _file_metadata_columns(spark, path)
    # Task startup and shuffle write overhead outweigh reading the few small files that Spark assigns to each task.
    n_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    small_files_df = (
        files_df.filter(is_small)
        .select(*metadata_columns, "content")
        .coalesce(n_partitions)
    )
    # Spark optimizes away a coalesce directly before a shuffle, so decode the content between the two.
    lines_df = explode_export_lines(
        _consolidate_partitions(small_files_df.withColumn("content", _decode_content()))
    )
    if files_df.filter(~is_small).isEmpty():
        return lines_df
    return lines_df.unionByName(
        _number_lines(
            spark.read.text(path, lineSep="\n").filter(~is_small), metadata_columns
        )
    )


def read_file_stream(
    spark: SparkSession, reader: DataStreamReader, input_dir: str
) -> DataFrame:
    """Stream incoming files for ``read_batch_lines``: small CSV files with their content, others with their path."""
    files_df = reader.load(input_dir, format="binaryFile", schema=BINARY_FILE_SCHEMA)
    is_small = _is_small_plain_file(spark)
    small_files_df = files_df.filter(is_small).select(
        *_file_metadata_columns(spark, input_dir), _decode_content()
    )
    return small_files_df.unionByName(
        files_df.filter(~is_small).select("path"), allowMissingColumns=True
    )


def read_batch_lines(batch_df: DataFrame, input_dir: str) -> DataFrame:
    """Read the lines of one micro-batch from ``read_file_stream``. The stream limits the number of files per batch."""
    # Spark lists a batch's files twice if any file name contains a glob character.
    deduplicated_df = _consolidate_partitions(batch_df).dropDuplicates(
        ["file_id", "path"]
    )
    files_df, metrics = stage_and_measure(
        deduplicated_df, large_paths=F.collect_set("path")
    )
    if not metrics["large_paths"]:
        return explode_export_lines(files_df)
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in metrics["large_paths"]
    ]
    large_file_lines_df = batch_df.sparkSession.read.text(escaped_paths, lineSep="\n")
    return explode_export_lines(files_df).unionByName(
        _number_lines(
            large_file_lines_df,
            _file_metadata_columns(batch_df.sparkSession, input_dir),
        )
    )


def _number_lines(text_df: DataFrame, metadata_columns: list[Column]) -> DataFrame:
    """Add the line number and file header to each row from Spark's text reader.

    Large files are read in parallel as input splits. A line's number is its position in its split plus the line count
    of the preceding splits, so the per-file window only sorts one row per split.
    """
    line, value = F.col("line"), F.col("value")
    lines_df = materialize(
        text_df.select(
            *metadata_columns,
            F.col("_metadata.file_block_start").alias("split_start"),
            F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
            .otherwise(value)
            .alias("line"),
            F.monotonically_increasing_id().alias("read_no"),
        )
    )
    split_key = ["file_id", "split_start"]
    split_stats_df = lines_df.groupBy(*split_key).agg(
        F.count("*").alias("n_lines"),
        F.min("read_no").alias("first_read_no"),
        F.min_by(F.when(F.col("split_start") == 0, line), "read_no").alias(
            "header_line"
        ),
    )
    cumulative_window = Window.partitionBy("file_id").orderBy("split_start")
    splits_df = split_stats_df.select(
        *split_key,
        (
            F.sum("n_lines").over(cumulative_window)
            - F.col("n_lines")
            - F.col("first_read_no")
            + 1
        ).alias("shift"),
        F.first("header_line").over(cumulative_window).alias("header_line"),
    )
    split_lookup = Lookup.of(
        _with_header(splits_df, F.col("header_line")).drop("header_line"), split_key
    )
    line_no = (F.col("read_no") + F.col("shift")).cast("int")
    return (
        split_lookup.attach(lines_df, ["read_no"])
        .withColumn("line_no", line_no)
        .select(*LINE_COLUMNS)
    )


def _whole_file_bytes(spark: SparkSession) -> int:
    return get_int_setting(spark, WHOLE_FILE_BYTES_SETTING, WHOLE_FILE_BYTES)


def _is_small_plain_file(spark: SparkSession) -> Column:
    """Match small ``.csv`` files. Other file types may be compressed, and only the text reader decompresses them."""
    is_csv = F.lower("_metadata.file_name").endswith(".csv")
    return is_csv & (F.col("_metadata.file_size") <= _whole_file_bytes(spark))


def _file_metadata_columns(spark: SparkSession, path: str) -> list[Column]:
    """Return the file ID and name. The ID breaks ties between sales, so it must not depend on the base directory."""
    base_dir_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]*){{{folder_depth(spark, path)}}}/"
    parsed_id = F.regexp_extract(
        "_metadata.file_name", EXPORT_NAME_PATTERN, 1
    ).try_cast("bigint")
    path_hash = F.xxhash64(
        F.regexp_replace("_metadata.file_path", base_dir_pattern, "")
    )
    return [
        F.coalesce(parsed_id, path_hash).alias("file_id"),
        F.col("_metadata.file_name"),
    ]


def _decode_content() -> Column:
    """Decode ``content``. A trailing CR ends the line, as the text reader cannot distinguish it from a final CRLF."""
    text = F.col("content").cast("string")
    return (
        F.when(text.endswith("\r"), F.concat(text, F.lit("\n")))
        .otherwise(text)
        .alias("content")
    )


def _consolidate_partitions(files_df: DataFrame) -> DataFrame:
    """Repartition to avoid many small output files, as Spark reads only a few dozen files per task, however small."""
    return files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "file_id"
    )


def _with_header(df: DataFrame, header_line: Column) -> DataFrame:
    layout_columns = parse_header_layout(
        F.col("header"), [field.csv_header for field in SALE_FIELDS]
    )
    return df.withColumn("header", header_names(header_line)).withColumns(
        layout_columns
    )
