"""Build and write forecast responses for both the batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.projection import (
    WEEKLY_BASELINE,
    forecast_points,
    points_as_json,
)
from tillcast.functions.values import alias_columns
from tillcast.operators.joins import Lookup
from tillcast.schema import TARGET
from tillcast.session import get_shuffle_partitions
from tillcast.sources.folders import glob_paths, rename
from tillcast.sources.requests import REQUEST_KEY

ALL_PRODUCTS = "all"
CURRENCY = "USD"
POINTS_PER_CHUNK = 5000


def forecast_scope() -> Column:
    """Return the join key for a forecast's scope: the product ID, or ``ALL_PRODUCTS`` if it is null."""
    return F.coalesce(F.col("product_id").cast("string"), F.lit(ALL_PRODUCTS))


class BaselineMeans(NamedTuple):
    """Per-product and overall mean sales amounts, used as base values for requested forecasts."""

    by_product: Lookup
    overall: float | None

    @classmethod
    def fit(cls, sales: DataFrame) -> BaselineMeans:
        totals = sales.groupBy("product_id").agg(
            F.sum(TARGET).alias("total"), F.count(TARGET).alias("n_amounts")
        )
        by_product = Lookup.of(totals, ["product_id"])
        return cls(
            by_product,
            by_product.table.agg(
                F.try_divide(F.sum("total"), F.sum("n_amounts"))
            ).first()[0],
        )

    def resolve(self, requests: DataFrame) -> DataFrame:
        """Add ``base`` or a 'no_history' error to each parsed request. Failed requests get null ``days`` and ``base``."""
        product_mean = F.try_divide("total", "n_amounts")
        base = F.when(F.col("product_id").isNull(), F.lit(self.overall)).otherwise(
            product_mean
        )
        error = F.coalesce("error", F.when(base.isNull(), "no_history"))
        return self.by_product.attach(requests, REQUEST_KEY).select(
            *REQUEST_KEY,
            "as_of",
            F.when(error.isNull(), F.col("days")).alias("days"),
            F.when(error.isNull(), base).alias("base"),
            error.alias("error"),
        )


def baseline_summary() -> dict[str, Column]:
    """Return the summary columns for a resolved request's trend and seasonality forecast."""
    return WEEKLY_BASELINE.summary(F.col("base"), F.col("days"))


def write_baseline_responses(resolved_requests: DataFrame, path: str) -> None:
    """Write responses to resolved requests using the trend and seasonality baseline."""
    write_forecast_responses(
        resolved_requests,
        lambda step: WEEKLY_BASELINE.at(F.col("base"), step),
        baseline_summary(),
        path,
    )


def write_forecast_responses(
    requests: DataFrame,
    forecast_at: Callable[[Column], Column],
    summary: Mapping[str, Column],
    path: str,
    json_suffix_at: Callable[[Column], Column] | None = None,
) -> None:
    """Write one JSON line per request, containing either its daily forecast and summary or its ``error``.

    A valid request may span millions of days, so long responses are written in chunks and never held in memory in full.
    For forecasts that repeat a few values, ``json_suffix_at`` can supply each step's ``point_ending`` so that each
    value is formatted only once.
    """
    days = F.col("days")
    success = F.col("error").isNull()
    header = [*REQUEST_KEY, success.alias("success"), "error", "days"]
    summary_struct = F.struct(*alias_columns(summary))
    needs_chunking = success & (days > POINTS_PER_CHUNK)
    unchunked_requests = requests.filter(~needs_chunking)
    if json_suffix_at:
        header_json = F.to_json(F.struct(*header))
        points_json = points_as_json(json_suffix_at, F.col("as_of"), days)
        body_parts = (
            F.lit(',"forecast":'),
            points_json,
            F.lit(',"summary":'),
            F.to_json(summary_struct),
            F.lit("}"),
        )
        unchunked_requests.select(
            F.when(
                success, F.concat(F.rtrim(header_json, F.lit("}")), *body_parts)
            ).otherwise(header_json)
        ).write.text(path)
        for file in glob_paths(requests.sparkSession, f"{path}/part-*.txt"):
            rename(requests.sparkSession, file, f"{file.removesuffix('.txt')}.json")
    else:
        unchunked_requests.select(
            *header,
            F.when(
                success, forecast_points(forecast_at, F.col("as_of"), F.lit(1), days)
            ).alias("forecast"),
            F.when(success, summary_struct).alias("summary"),
        ).write.json(path)
    if not requests.filter(needs_chunking).isEmpty():
        _write_in_chunks(
            requests.filter(needs_chunking),
            forecast_at,
            F.struct(*header),
            summary_struct,
            path,
        )


def _write_in_chunks(
    requests: DataFrame,
    forecast_at: Callable[[Column], Column],
    header: Column,
    summary: Column,
    path: str,
) -> None:
    """Write each response's chunks in order from a single task, separated by spaces, which JSON ignores."""

    def to_json_fragment(value: Column) -> Column:
        return F.regexp_replace(F.to_json(value), r"\A.|.\z", "")

    spark = requests.sparkSession
    days = F.col("days")
    first_step = F.col("first_step")
    last_step = F.least(first_step + POINTS_PER_CHUNK - 1, days)
    is_first_in_partition = F.monotonically_increasing_id() % (1 << 33) == 0
    chunks = (
        requests.repartition(get_shuffle_partitions(spark), *REQUEST_KEY)
        .withColumn("line_start", F.when(is_first_in_partition, "{").otherwise("\n{"))
        .withColumn(
            "first_step", F.explode(F.sequence(F.lit(1), days, F.lit(POINTS_PER_CHUNK)))
        )
    )
    prefix = F.when(
        first_step == 1,
        F.concat("line_start", to_json_fragment(header), F.lit(',"forecast":[')),
    ).otherwise(",")
    suffix = F.when(
        last_step == days,
        F.concat(F.lit('],"summary":'), F.to_json(summary), F.lit("}")),
    ).otherwise("")
    text = chunks.select(
        F.concat(
            prefix,
            to_json_fragment(
                forecast_points(forecast_at, F.col("as_of"), first_step, last_step)
            ),
            suffix,
        )
    )
    text.write.option("maxRecordsPerFile", 0).text(f"{path}/_long", lineSep=" ")
    for index, file in enumerate(glob_paths(spark, f"{path}/_long/part-*")):
        rename(spark, file, f"{path}/long-{index:05d}.json")
