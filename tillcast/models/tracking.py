"""Experiment tracking backed by a folder's ``training_runs`` and ``run_metrics`` tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.metrics import TRAINING_METRICS
from tillcast.functions.values import finite_or_null
from tillcast.models.registry import MODEL_TYPE
from tillcast.models.settings import BoostingParams
from tillcast.sources.tables import read_table, create_small_df, table_path

TRACKING_TABLES = ("run_metrics", "training_runs")
RUN_SCHEMA = (
    "run_id string, experiment string, run_name string, product_id bigint, status string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, params array<struct<name: string, value: string>>, "
    "tags array<struct<name: string, value: string>>"
)
METRIC_SCHEMA = "run_id string, metric string, step int, metric_value double, logged_at timestamp_ntz"

# Names used when logging runs. Despite its name, "train_rmse" is the holdout RMSE after each tree.
DEFAULT_EXPERIMENT = "sales_forecast"
CURVE_METRIC = "train_rmse"
TAGS = {
    "model_type": MODEL_TYPE,
    "problem_type": "time_series_forecast",
    "framework": "spark",
}


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class Run:
    """An active training run. Metrics are buffered and written in one batch when it finishes."""

    run_id: str = field(default_factory=lambda: uuid4().hex)
    started_at: datetime = field(default_factory=_utc_now)
    points: list[tuple] = field(default_factory=list)

    def log(self, metric: str, value: float | None, step: int = 0) -> None:
        """Log a metric value. None is stored as NaN because the table does not allow nulls."""
        self.points.append(
            (
                self.run_id,
                metric,
                step,
                float("nan") if value is None else value,
                _utc_now(),
            )
        )


@dataclass(frozen=True)
class RunTracker:
    """Reads and appends to the tracking tables in ``folder``. Existing runs are never overwritten."""

    spark: SparkSession
    folder: str

    @contextmanager
    def run(
        self,
        hyperparams: BoostingParams,
        product: int | None = None,
        experiment: str = DEFAULT_EXPERIMENT,
        name: str | None = None,
    ) -> Iterator[Run]:
        """Track the ``with`` block as a run. The run row is written last, so a killed run never appears finished."""
        run, status = Run(), "FAILED"
        try:
            yield run
            self._append("run_metrics", run.points, METRIC_SCHEMA)
            status = "FINISHED"
        finally:
            name = name or f"{MODEL_TYPE}_{run.started_at:%Y%m%d_%H%M%S}"
            params = _to_name_value_pairs(hyperparams._asdict())
            tags = _to_name_value_pairs(TAGS)
            row = (
                run.run_id,
                experiment,
                name,
                product,
                status,
                run.started_at,
                _utc_now(),
                params,
                tags,
            )
            self._append("training_runs", [row], RUN_SCHEMA)

    def runs(self) -> DataFrame:
        """Return one row per run."""
        return read_table(self.spark, self.folder, "training_runs")

    def logged_points(self) -> DataFrame:
        """Return the raw metric records."""
        return read_table(self.spark, self.folder, "run_metrics")

    def points(self) -> DataFrame:
        """Return the latest finite value per run, metric and step, breaking ties by the largest value."""
        finite_df = self.logged_points().filter(
            finite_or_null(F.col("metric_value")).isNotNull()
        )
        latest_value = F.max(F.struct("logged_at", "metric_value"))["metric_value"]
        return finite_df.groupBy("run_id", "metric", "step").agg(
            latest_value.alias("metric_value")
        )

    def finished_runs(self) -> DataFrame:
        """Return finished runs that have a holdout RMSE, with the training metrics pivoted into columns."""
        metric = F.col("metric")
        metrics_df = self.points().filter(
            (F.col("step") == 0)
            & metric.isin([name.upper() for name in TRAINING_METRICS])
        )
        aggs = [
            F.max(F.when(metric == name.upper(), F.col("metric_value"))).alias(name)
            for name in TRAINING_METRICS
        ]
        pivoted_df = metrics_df.groupBy("run_id").agg(*aggs)
        return (
            self.runs()
            .filter("status = 'FINISHED'")
            .join(pivoted_df.filter("rmse IS NOT NULL"), "run_id")
        )

    def record(self, run_id: str) -> DataFrame:
        """Return a run's parameters, tags and metrics as rows of ``kind, name, step, text_value, metric_value``."""
        run_filter = F.col("run_id") == run_id
        run_df = (
            self.runs()
            .filter(run_filter)
            .select(F.col("params").alias("param"), F.col("tags").alias("tag"))
        )
        metadata_df = run_df.unpivot([], ["param", "tag"], "kind", "entries").select(
            "kind", F.inline("entries")
        )
        metrics_df = (
            self.logged_points()
            .filter(run_filter)
            .select(
                F.lit("metric").alias("kind"),
                F.col("metric").alias("name"),
                "step",
                F.nanvl("metric_value", F.lit(None)).alias("metric_value"),
            )
        )
        return metadata_df.select(
            "kind", "name", F.lit(0).alias("step"), F.col("value").alias("text_value")
        ).unionByName(metrics_df, allowMissingColumns=True)

    def _append(self, table_name: str, rows: list[tuple], schema: str) -> None:
        create_small_df(self.spark, rows, schema).write.parquet(
            table_path(self.folder, table_name), mode="append"
        )


def get_run_parameter(name: str) -> Column:
    """Return the string value of a run's first parameter matching ``name``, or null if there is none."""
    return F.get(F.filter("params", lambda entry: entry["name"] == name), 0)["value"]


def _to_name_value_pairs(values: Mapping[str, object]) -> list[dict[str, str]]:
    return [{"name": name, "value": str(value)} for name, value in values.items()]
