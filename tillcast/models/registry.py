"""Model registry backed by a folder's ``saved_models`` (one row per model) and ``model_nodes`` (one per node) tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.errors import CorruptModelError, NoModelError
from tillcast.models.ensemble import NODE_TYPES, TreeEnsemble
from tillcast.models.settings import BoostingParams
from tillcast.session import get_int_setting
from tillcast.sources.tables import table_exists, create_small_df, table_path

MODEL_TABLES = ("model_nodes", "saved_models")
CATALOG_SCHEMA = (
    "model_id bigint, saved_at timestamp_ntz, model_type string, booster string, n_estimators int, max_depth int, "
    "learning_rate double, base_score double, feature_names array<string>"
)
NODE_SCHEMA = "model_id bigint, " + ", ".join(
    f"{name} {dtype}" for name, dtype in NODE_TYPES.items()
)

MODEL_TYPE = "boosted_trees"
BOOSTER = "gbtree"

# Loaded models are serialized to every task, so large registries load in groups. The production model has 12,000 nodes.
MAX_LOADED_NODES_SETTING = "spark.tillcast.loadedNodes"
DEFAULT_MAX_LOADED_NODES = 1_000_000


class SavedModel(NamedTuple):
    model_id: int
    ensemble: TreeEnsemble


def utc_now() -> Column:
    """Return the current UTC timestamp, regardless of the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


class Registry(NamedTuple):
    """Models stored as catalog and node tables. The latest model is chosen by ``saved_at``, then ``model_id``."""

    catalog: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Registry:
        """Read the registry from ``folder``, treating missing tables as empty."""

        def read_or_empty(name: str, schema: str) -> DataFrame:
            if not table_exists(spark, folder, name):
                return create_small_df(spark, [], schema)
            return spark.read.schema(schema).parquet(table_path(folder, name))

        return cls(
            read_or_empty("saved_models", CATALOG_SCHEMA),
            read_or_empty("model_nodes", NODE_SCHEMA),
        )

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        model: TreeEnsemble,
        params: BoostingParams,
        model_id: int = 1,
    ) -> Registry:
        """Create a registry containing a single newly fitted model."""
        hyperparams = params.n_estimators, params.max_depth, params.learning_rate
        entry = (
            model_id,
            None,
            MODEL_TYPE,
            BOOSTER,
            *hyperparams,
            model.base_score,
            model.features,
        )
        nodes = zip(*(model.nodes[name].tolist() for name in NODE_TYPES), strict=True)
        return cls(
            create_small_df(spark, [entry], CATALOG_SCHEMA).withColumn(
                "saved_at", utc_now()
            ),
            create_small_df(spark, ((model_id, *node) for node in nodes), NODE_SCHEMA),
        )

    def write(self, folder: str) -> None:
        """Append the models to ``folder``. The catalog is written last, so it never lists an incomplete model."""
        self.nodes.write.parquet(table_path(folder, "model_nodes"), mode="append")
        self.catalog.write.parquet(table_path(folder, "saved_models"), mode="append")

    def newer_than(self, other: Registry) -> Registry:
        """Return a copy with ``saved_at`` later than every model in ``other``, even under clock skew."""
        latest_saved_at = other.catalog.agg(F.max("saved_at").cast("string")).first()[0]
        min_saved_at = F.lit(latest_saved_at).cast("timestamp_ntz") + F.expr(
            "INTERVAL 1 MICROSECOND"
        )
        return self._replace(
            catalog=self.catalog.withColumn(
                "saved_at", F.greatest("saved_at", min_saved_at)
            )
        )

    def unused_id(self) -> int:
        """Return the next model ID, accounting for orphaned nodes left by interrupted writes."""
        ids = self.catalog.select("model_id").union(self.nodes.select("model_id"))
        return (ids.agg(F.max("model_id")).first()[0] or 0) + 1

    def newest_entry(self) -> DataFrame:
        """Return the catalog row of the latest (active) model."""
        return self.catalog.orderBy(F.desc("saved_at"), F.desc("model_id")).limit(1)

    def load_newest(self) -> SavedModel:
        """Load the latest (active) model."""
        for model in self._load(self.newest_entry().collect()):
            return model
        raise NoModelError("there is no saved model; train and save one first")

    def features(self) -> list[str]:
        """Return the sorted, distinct feature names across all models."""
        return sorted(
            name
            for (name,) in self.catalog.select(F.explode("feature_names"))
            .distinct()
            .collect()
        )

    def only(self, df: DataFrame) -> Registry:
        """Filter the catalog to models whose ``model_id`` appears in ``df``."""
        return self._replace(
            catalog=self.catalog.join(
                df.select("model_id").distinct(), "model_id", "left_semi"
            )
        )

    def load_if_small(self) -> list[SavedModel] | None:
        """Load all models, or return None if the node count exceeds the per-group limit."""
        return (
            list(self._load(self.catalog.collect()))
            if self.nodes.count() <= self._group_nodes()
            else None
        )

    def load_in_groups(self) -> Iterator[list[SavedModel]]:
        """Load all models in groups bounded by node count. Always yields at least one group, which may be empty."""
        counts_df = self.catalog.join(
            self.nodes.groupBy("model_id").count(), "model_id", "left"
        ).fillna(0, ["count"])
        group = []
        n_nodes = 0
        max_nodes = self._group_nodes()
        for entry in counts_df.toLocalIterator():
            if group and n_nodes + entry["count"] > max_nodes:
                yield list(self._load(group))
                group, n_nodes = [], 0
            group.append(entry)
            n_nodes += entry["count"]
        yield list(self._load(group))

    def _group_nodes(self) -> int:
        return get_int_setting(
            self.nodes.sparkSession, MAX_LOADED_NODES_SETTING, DEFAULT_MAX_LOADED_NODES
        )

    def _load(self, entries: Sequence[Row]) -> Iterator[SavedModel]:
        nodes = self.nodes.filter(
            F.col("model_id").isin([entry.model_id for entry in entries])
        ).toArrow()
        model_ids = nodes["model_id"].to_numpy()
        for entry in entries:
            model_nodes = nodes.filter(model_ids == entry.model_id)
            if error := _find_integrity_error(entry, model_nodes):
                raise CorruptModelError(
                    f"the saved model {entry.model_id} is not whole: {error}"
                )
            yield SavedModel(
                entry.model_id,
                TreeEnsemble(entry.feature_names, entry.base_score, model_nodes),
            )

    def importances(self, even_without_splits: bool = False) -> DataFrame:
        """Return each model's feature importances (normalized mean gain per split), with ``rank`` 1 for the highest.

        For a model with no splits, every importance is 0, or 1 / n_features if ``even_without_splits`` is set.
        """
        features = self.catalog.select(
            "model_id",
            F.posexplode("feature_names").alias("feature_position", "feature"),
        )
        split_stats = self.nodes.groupBy("model_id", "feature").agg(
            F.count("*").alias("n_splits"), F.avg("gain").alias("mean_gain")
        )
        model_window = Window.partitionBy("model_id")
        default_importance = (
            1 / F.count("*").over(model_window) if even_without_splits else F.lit(0.0)
        )
        importance = F.coalesce(
            F.try_divide("mean_gain", F.sum("mean_gain").over(model_window)),
            default_importance,
        )
        return (
            features.join(split_stats, ["model_id", "feature"], "left")
            .fillna(0, ["n_splits", "mean_gain"])
            .withColumn("importance", importance)
            .withColumn(
                "rank",
                F.row_number().over(
                    model_window.orderBy(F.desc("importance"), "feature")
                ),
            )
            .drop("mean_gain")
        )


def _find_integrity_error(entry: Row, nodes: pa.Table) -> str | None:
    """Validate ``nodes`` against the catalog ``entry`` and return the first error message, or None if valid."""
    tree_key = nodes["tree_no"].to_numpy().astype(np.int64) << 32
    node_no = nodes["node_no"].to_numpy().astype(np.int64)
    node_keys = tree_key + node_no
    left_children = (tree_key + 2 * node_no)[nodes["feature"].is_valid().to_numpy()]
    if len(np.unique(node_keys)) < len(node_keys):
        return "a node is listed twice"
    if np.sum(node_no == 1) != entry.n_estimators:
        return f"it has {np.sum(node_no == 1)} of its {entry.n_estimators} trees"
    if not np.isin([left_children, left_children + 1], node_keys).all():
        return "a split lacks a child"
    if not set(nodes["feature"].unique().drop_null().to_pylist()) <= set(
        entry.feature_names
    ):
        return "a split is on a feature that the model does not list"
    return None


def write_importances(importances: DataFrame, path: str) -> None:
    """Write one CSV per model, with a header: feature position, importance and name, by descending importance."""
    sorted_df = importances.repartition("model_id").sortWithinPartitions(
        "model_id", "rank"
    )
    sorted_df.select(
        "model_id",
        F.col("feature_position").alias("feature"),
        "importance",
        F.col("feature").alias("name"),
    ).write.partitionBy("model_id").csv(
        path, header=True, escape='"', ignoreTrailingWhiteSpace=False
    )
