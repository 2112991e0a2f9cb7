"""A trained model packaged with the artifacts needed to score raw sales."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from tillcast.models.ensemble import TreeEnsemble
from tillcast.models.registry import Registry, write_importances
from tillcast.models.settings import BoostingParams
from tillcast.operators.encoding import Encodings
from tillcast.operators.features import FeatureSpec, FeatureTable, build_model_features
from tillcast.schema import SALE_KEY
from tillcast.session import run_concurrently
from tillcast.sources.folders import read_text, write_text
from tillcast.sources.outputs import Output


class ModelBundle(NamedTuple):
    """A tree ensemble with its feature order, feature spec (lags and extra features) and encodings.

    The default split direction for missing values is stored in the trees. ``product`` is the single product the model
    was trained on, or None for all products.
    """

    model: TreeEnsemble
    encodings: Encodings
    spec: FeatureSpec
    product: int | None

    @classmethod
    def of(
        cls, model: TreeEnsemble, features: FeatureTable, product: int | None = None
    ) -> ModelBundle:
        """Create a bundle for a model trained on ``features``."""
        return cls(model, features.encodings, features.spec, product)

    def save(self, spark: SparkSession, path: str, params: BoostingParams) -> DataFrame:
        """Write the bundle and its feature importance CSV to ``path``, and return the importances.

        The output directory can also be read as a ``Registry``.
        """
        registry = Registry.of(spark, self.model, params)
        importances = registry.importances(even_without_splits=True)
        write_text(
            spark,
            f"{path}/features.json",
            json.dumps({"spec": asdict(self.spec), "product": self.product}),
        )
        run_concurrently(
            spark,
            lambda: registry.write(path),
            lambda: self.encodings.save(f"{path}/lookups"),
            lambda: write_importances(importances, f"{path}/feature_importance"),
        )
        return importances

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        """Load a saved bundle from ``path``, or from its latest commit if it is a job output directory."""
        store = Output(spark, path)
        path = store.latest() if store.has_commits else store.root
        model = Registry.read(spark, path).load_newest().ensemble
        metadata = json.loads(read_text(spark, f"{path}/features.json"))
        spec = FeatureSpec.from_dict(metadata["spec"])
        return cls(
            model,
            Encodings.load(spark, f"{path}/lookups", spec.mean_encoded),
            spec,
            metadata["product"],
        )

    def features_of(
        self,
        sales: DataFrame,
        identity: Sequence[str] = SALE_KEY,
        wanted: Column | None = None,
    ) -> DataFrame:
        """Build features for the complete sales records the model applies to, optionally filtered by ``wanted``.

        Applies the same preprocessing as in training.
        """
        spec = replace(self.spec, identity=tuple(identity))
        return build_model_features(
            sales, self.product, spec, self.encodings, wanted
        ).sales
