"""Jobs that turn raw sales into the model-ready feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.features import (
    FeatureSpec,
    FeatureTable,
    build_features,
    feature_vector,
    build_model_features,
    get_seed_rows,
)
from tillcast.operators.series import LAGS
from tillcast.operators.time_order import with_contiguous_position
from tillcast.plans.ingest import report_counts
from tillcast.schema import CSV_LINE_KEY, TARGET
from tillcast.session import run_concurrently
from tillcast.sources.csv_lines import read_folder_lines, read_exports, unpack_exports
from tillcast.sources.outputs import Output
from tillcast.sources.sales_csv import LoadedSales, load_sales
from tillcast.sources.tables import has_invalid_date, read_sales, read_table, cast_sales

# Default product ID for single-product jobs.
DEFAULT_PRODUCT = 1055


def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    product: int | None = None,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Write the feature table for one or all products, along with its feature names and lookups.

    Sales with an invalid date string are also copied unchanged to a quarantine table.
    """
    raw = read_table(spark, data_dir, "sale_history")
    sales = cast_sales(raw)
    with Output(spark, output).commit() as folder:
        features, _ = run_concurrently(
            spark,
            lambda: build_model_features(
                sales, product, FeatureSpec.of(sales, lags)
            ).save(folder),
            lambda: raw.filter(has_invalid_date(raw)).write.parquet(
                f"{folder}/quarantine"
            ),
        )
    return features.compact()


def feature_table_one_product(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    product: int = DEFAULT_PRODUCT,
) -> DataFrame:
    """Write one product's feature table, with encodings and medians fitted on the sales of all products."""
    return feature_table_build(spark, data_dir, output, product)


def features_from_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    output: str | None = None,
    product: int | None = None,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Run the full feature pipeline on a folder of CSV files and write the feature table."""
    features, _ = save_csv_features(Output(spark, output), csv_folder, product, lags)
    return features.compact()


def wide_features_from_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    output: str | None = None,
    product: int | None = None,
) -> DataFrame:
    """Build the feature table from CSV files, adding each column outside the schema as feature ``extra_<name>``.

    String columns are target-encoded as ``extra_<name>_encoded``. Most files lack any given extra column, so sales
    with a missing value are retained with a null.
    """
    features, _ = save_csv_features(
        Output(spark, output), csv_folder, product, keep_extras=True
    )
    return features.wide()


def csv_to_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    product: int | None = None,
) -> DataFrame:
    """Unpack the archived shop exports into CSV files and build the feature table from that folder."""
    csv_folder = unpack_exports(read_exports(spark, data_dir))
    return features_from_csv_folder(spark, csv_folder, output, product)


def feature_table_extra_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    product: int | None = None,
) -> DataFrame:
    """Unpack the archived shop exports and build a feature table that includes columns outside the sales schema."""
    csv_folder = unpack_exports(read_exports(spark, data_dir))
    return wide_features_from_csv_folder(spark, csv_folder, output, product)


def feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble a labeled feature vector for each complete sale, and write the feature names in vector order."""
    features = build_features(read_sales(spark, data_dir))
    inputs = with_contiguous_position(features.model_inputs())
    with Output(spark, output).commit() as folder:
        features.save_names(folder)
    return inputs.select(
        "sale_id",
        "position",
        F.col(TARGET).alias("label"),
        feature_vector(inputs, features.names).alias("features"),
    )


def forecast_seed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest complete feature row, used to seed its forecast."""
    return get_seed_rows(build_features(read_sales(spark, data_dir)).compact())


def save_csv_features(
    store: Output,
    csv_folder: str,
    product: int | None,
    lags: Sequence[int] = LAGS,
    keep_extras: bool = False,
) -> tuple[FeatureTable, LoadedSales]:
    """Load CSV files and write their sales, rejected lines, feature table and row counts in a single commit."""
    with store.commit() as folder:
        loaded = load_sales(
            read_folder_lines(store.spark, csv_folder), f"{folder}/sales", keep_extras
        )
        spec = FeatureSpec.of(loaded.accepted, lags, CSV_LINE_KEY)
        features = build_model_features(loaded.accepted, product, spec).save(folder)
        n_raw = loaded.n_accepted + loaded.n_rejected
        n_retained = features.sales.count()
        report_counts(
            store.spark,
            folder,
            {"raw": n_raw, "rejected": loaded.n_rejected, "kept": n_retained},
        )
    return features, loaded
