"""Parse logged JSON requests into typed rows. Invalid requests get an ``error`` and null values, never failing a job."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.json_text import (
    as_integer,
    as_string,
    get_member,
    parse_object_members,
)
from tillcast.functions.projection import DEFAULT_HORIZON
from tillcast.schema import require_columns
from tillcast.session import get_shuffle_partitions
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import repartition_if_small, read_table

REQUEST_KEY = ("request_id",)


def parse_forecast_requests(log_df: DataFrame) -> DataFrame:
    """Parse each request into ``request_id, as_of, days, product_id, error``. Both JSON members are optional."""
    days = F.col("days")
    product_id = F.col("product_id")
    parsed_df = _with_json_members(log_df, ["days", "product_id"]).withColumns(
        {
            "as_of": F.to_date("received_at"),
            "days": F.when(F.col("days_member").isNull(), DEFAULT_HORIZON).otherwise(
                as_integer(F.col("days_member"))
            ),
            "product_id": _parse_product_id(F.col("product_id_member")),
        }
    )
    max_days = F.datediff(F.lit(datetime.date.max.isoformat()), "as_of")
    error = (
        F.when(F.col("members").isNull(), "bad_json")
        .when(days.isNull() | ~days.between(1, max_days), "bad_days")
        .when(
            F.col("product_id_member.value").isNotNull() & product_id.isNull(),
            "bad_product",
        )
    )
    return parsed_df.withColumn("error", error).select(
        "request_id",
        "as_of",
        _null_if_invalid("days").cast("int").alias("days"),
        _null_if_invalid("product_id"),
        "error",
    )


def parse_predict_requests(log_df: DataFrame) -> DataFrame:
    """Parse each request into ``request_id, received_at, product_id, region, quantity, error``.

    All JSON members are required.
    """
    parsed_df = _with_json_members(
        log_df, ["product_id", "region", "quantity"]
    ).withColumns(
        {
            "product_id": _parse_product_id(F.col("product_id_member")),
            "region": as_string(F.col("region_member")),
            "quantity": as_integer(F.col("quantity_member")),
        }
    )
    error = (
        F.when(F.col("members").isNull(), "bad_json")
        .when(F.col("product_id").isNull(), "bad_product")
        .when(F.col("region").isNull(), "bad_region")
        .when(F.col("quantity").isNull(), "bad_quantity")
    )
    return parsed_df.withColumn("error", error).select(
        "request_id",
        "received_at",
        *map(_null_if_invalid, ["product_id", "region", "quantity"]),
        "error",
    )


def read_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct forecast requests. Deduplication runs after parsing, when the rows are small."""
    return parse_forecast_requests(
        repartition_if_small(read_table(spark, data_dir, "forecast_requests"))
    ).distinct()


def stage_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition and materialize the distinct forecast requests.

    A request of a few bytes expands to many forecast days, so parallelism is set explicitly rather than by input size.
    """
    return materialize(
        read_forecast_requests(spark, data_dir).repartition(
            get_shuffle_partitions(spark), *REQUEST_KEY
        )
    )


def read_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct prediction requests."""
    return parse_predict_requests(
        repartition_if_small(read_table(spark, data_dir, "predict_requests"))
    ).distinct()


def _with_json_members(log_df: DataFrame, member_names: Sequence[str]) -> DataFrame:
    require_columns(log_df, [*REQUEST_KEY, "received_at", "body"], "the request log")
    parsed_df = log_df.withColumn("members", parse_object_members(F.col("body")))
    return parsed_df.withColumns(
        {f"{name}_member": get_member(F.col("members"), name) for name in member_names}
    )


def _parse_product_id(member: Column) -> Column:
    """Parse a product ID from a JSON integer or from a string of digits, as sent by web forms."""
    text = as_string(member)
    return F.coalesce(
        as_integer(member), F.when(text.rlike(r"\A[0-9]++\z"), text.try_cast("bigint"))
    )


def _null_if_invalid(name: str) -> Column:
    return F.when(F.col("error").isNull(), F.col(name)).alias(name)
