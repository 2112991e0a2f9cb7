"""Read and write the Parquet tables in a data folder, and cast raw sales to the sales schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.errors import TillcastError
from tillcast.functions.calendar import parse_sale_date
from tillcast.functions.values import finite_or_null, quoted
from tillcast.schema import (
    REQUIRED_COLUMNS,
    SALE_COLUMNS,
    SALE_FIELDS,
    SALE_KEY,
    require_columns,
)
from tillcast.session import get_int_setting
from tillcast.sources.folders import is_file, glob_paths

DELIVERY_KEY = ("delivery_id", "received_at", "sale_id")

# Maximum number of columns that dummy levels or unknown input columns may add to a table.
MAX_COLUMNS_SETTING = "spark.tillcast.maxColumns"
MAX_COLUMNS = 10_000


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table, which may be a single Parquet file or a folder of them."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table with its stored schema."""
    path = table_path(folder, name)
    if not glob_paths(spark, path):
        raise TillcastError(f"there is no table at {path}")
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named table exists. An empty folder left by an interrupted write does not count."""
    path = table_path(folder, name)
    return is_file(spark, path) or bool(glob_paths(spark, f"{path}/[!_.]*"))


def copy_missing_tables(
    spark: SparkSession, source_dir: str, target_dir: str, names: Iterable[str]
) -> None:
    """Copy each named table that exists in ``source_dir`` but not in ``target_dir``."""
    for name in names:
        if table_exists(spark, source_dir, name) and not table_exists(
            spark, target_dir, name
        ):
            read_table(spark, source_dir, name).write.parquet(
                table_path(target_dir, name), mode="append"
            )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, so that expensive parsing leaves no core idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores)


def build_writer(df: DataFrame) -> DataFrameWriter:
    """Build a writer with dictionary encoding disabled for double columns.

    Doubles rarely repeat, and skipping the dictionary cuts the cost of writing a wide table by a third.
    """
    options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.write.options(**options)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The path must not already exist."""
    build_writer(df).parquet(path, partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    if partition_by and not glob_paths(df.sparkSession, f"{path}/*=*"):
        # An empty partitioned write creates no data files, so add one from which later readers can infer the schema.
        stored_df.write.parquet(path, mode="append")
    return stored_df


def write_compressed(
    df: DataFrame, path: str, dictionary_columns: Iterable[str] = ()
) -> DataFrame:
    """Write a large, long-lived table as zstd-compressed Parquet and read it back.

    Dictionary encoding is re-enabled for the double columns in ``dictionary_columns``.
    """
    options = {
        f"parquet.enable.dictionary#{name}": "true" for name in dictionary_columns
    }
    build_writer(df).options(**options).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines and read it back. The path must not already exist."""
    df.write.json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from values on the driver, such as fitted levels or scores."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def collect_within_column_limit(df: DataFrame, description: str) -> list[Row]:
    """Collect rows that will each become a column, raising an error if they exceed the session's column limit."""
    max_columns = get_int_setting(df.sparkSession, MAX_COLUMNS_SETTING, MAX_COLUMNS)
    rows = df.limit(max_columns + 1).collect()
    if len(rows) > max_columns:
        raise TillcastError(
            f"there are too many {description}: over {max_columns}, which {MAX_COLUMNS_SETTING} can raise"
        )
    return rows


def cast_sales(
    raw_df: DataFrame, identity: Sequence[str] = SALE_KEY, keep_extras: bool = False
) -> DataFrame:
    """Cast raw sales to the sales schema. Invalid dates and non-finite numbers become null; strings are unchanged.

    Columns outside the schema are dropped or, with ``keep_extras``, kept as strings in the ``extras`` map.
    """
    require_columns(raw_df, [*identity, *REQUIRED_COLUMNS], "the sales table")
    source_types = dict(raw_df.dtypes)
    columns = []
    for name, _, target_type in SALE_FIELDS:
        if name not in source_types:
            columns.append(F.lit(None).cast(target_type).alias(name))
        elif target_type == "date" and source_types[name] == "string":
            columns.append(parse_sale_date(F.col(name)).alias(name))
        elif target_type == "double":
            columns.append(finite_or_null(F.col(name).cast(target_type)).alias(name))
        else:
            columns.append(
                name
                if source_types[name] == target_type
                else F.col(name).cast(target_type)
            )
    if keep_extras:
        extra_columns = [
            name for name in raw_df.columns if name not in (*identity, *SALE_COLUMNS)
        ]
        map_args = (
            arg
            for name in extra_columns
            for arg in (F.lit(name), _cast_to_string(name, source_types[name]))
        )
        columns.append(
            F.create_map(*map_args).cast("map<string, string>").alias("extras")
        )
    return raw_df.select(*identity, *columns)


def _cast_to_string(name: str, source_type: str) -> Column:
    return (
        finite_or_null(quoted(name))
        if source_type in ("float", "double")
        else quoted(name)
    ).cast("string")


def has_invalid_date(raw_df: DataFrame) -> Column:
    """Return a predicate that is true where ``sale_date`` is a string that cannot be parsed as a date."""
    if dict(raw_df.dtypes)["sale_date"] != "string":
        return F.lit(False)
    return F.col("sale_date").isNotNull() & parse_sale_date(F.col("sale_date")).isNull()


def read_sales(
    spark: SparkSession, data_dir: str, keep_extras: bool = False
) -> DataFrame:
    """Read the sales history and cast it to the sales schema."""
    return cast_sales(
        read_table(spark, data_dir, "sale_history"), keep_extras=keep_extras
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new and corrected sales and cast it to the sales schema, without deduplicating."""
    return cast_sales(read_table(spark, data_dir, "sale_feed"), DELIVERY_KEY)
