"""Build and store the model-ready feature table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import MissingColumnsError
from tillcast.functions.calendar import (
    CALENDAR_FEATURES,
    CALENDAR_FIELDS,
    CALENDAR_FLAGS,
    calendar_columns,
)
from tillcast.functions.financial import FINANCIAL_FEATURES, financial_columns
from tillcast.functions.values import alias_columns, quoted
from tillcast.operators.encoding import (
    MEAN_FEATURES,
    MEDIAN_FLAGS,
    Encodings,
    PackedLevels,
    median_flag_columns,
)
from tillcast.operators.extras import ExtraColumn, infer_extra_columns
from tillcast.operators.ordering import get_last_n_rows
from tillcast.operators.reach import history_of_wanted
from tillcast.operators.series import (
    FULL_HISTORY,
    LAGS,
    History,
    WindowTransform,
    is_complete,
    lag_name,
    plan_history,
)
from tillcast.schema import (
    DUMMY_COLUMNS,
    MEAN_ENCODED_COLUMNS,
    MEASURE_COLUMNS,
    PRODUCT_DAY,
    SALE_KEY,
    TARGET,
)
from tillcast.session import run_concurrently
from tillcast.sources.key_filter import split_by_bloom_filter
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import create_small_df, write_compressed

FEATURES_AFTER_DUMMIES = (
    *MEAN_FEATURES,
    *FINANCIAL_FEATURES,
    *MEDIAN_FLAGS,
    *CALENDAR_FLAGS,
    "time_index",
)


@dataclass(frozen=True)
class FeatureSpec:
    """Feature configuration: lookback settings, the unique key of a sale, and the extra input columns to use."""

    history: History = FULL_HISTORY
    identity: tuple[str, ...] = SALE_KEY
    extras: tuple[ExtraColumn, ...] = ()

    @classmethod
    def of(
        cls,
        sales_df: DataFrame,
        lags: Sequence[int] = LAGS,
        identity: Sequence[str] = SALE_KEY,
    ) -> FeatureSpec:
        """Build a spec for the standard features with ``lags``, plus one feature per extra column in ``sales_df``."""
        return cls(
            History(tuple(lags)),
            tuple(identity),
            infer_extra_columns(sales_df) if "extras" in sales_df.columns else (),
        )

    @classmethod
    def from_dict(cls, fields: dict) -> FeatureSpec:
        """Deserialize a spec from ``dataclasses.asdict`` output after a JSON round trip."""
        history = History(
            tuple(fields["history"]["lags"]), fields["history"]["rolling_rows"]
        )
        return cls(
            history,
            tuple(fields["identity"]),
            tuple(ExtraColumn(*extra) for extra in fields["extras"]),
        )

    def with_extra_columns(self, sales_df: DataFrame) -> DataFrame:
        """Replace the ``extras`` map with one typed column per extra."""
        return sales_df.withColumns(
            {extra.name: extra.value() for extra in self.extras}
        ).drop("extras")

    @property
    def extra_features(self) -> list[str]:
        return [extra.feature for extra in self.extras]

    @property
    def mean_encoded(self) -> list[str]:
        """The string columns that use mean target encoding."""
        return [
            *MEAN_ENCODED_COLUMNS,
            *(extra.name for extra in self.extras if extra.is_text),
        ]

    @property
    def features_before_dummies(self) -> list[str]:
        return [
            *MEASURE_COLUMNS,
            *self.extra_features,
            *CALENDAR_FIELDS,
            *self.history.names,
        ]

    @property
    def numeric_features(self) -> list[str]:
        """All features except the dummy variables."""
        return [*self.features_before_dummies, *FEATURES_AFTER_DUMMIES]

    @property
    def own_sale_features(self) -> set[str]:
        """The features derived from a sale's own amount or quantity, which are unavailable before the sale occurs."""
        amount_features = {"revenue", "discount_amount", "net_revenue"}
        return {
            "quantity_sold",
            *self.history.rolling_names,
            *MEAN_FEATURES,
            *amount_features,
            *MEDIAN_FLAGS,
        }


STANDARD_FEATURES = FeatureSpec()


@dataclass(frozen=True)
class FeatureTable:
    """Complete sales records with their features, and the encodings used to compute them."""

    sales: DataFrame
    encodings: Encodings
    spec: FeatureSpec = STANDARD_FEATURES

    @property
    def stored_columns(self) -> dict[str, str]:
        """A mapping from feature name to stored column name, in vector order."""
        return {
            **{name: name for name in self.spec.features_before_dummies},
            **{
                dummy.feature: dummy.column_name
                for dummy in self.encodings.levels.dummies()
            },
            **{name: name for name in FEATURES_AFTER_DUMMIES},
        }

    @property
    def names(self) -> list[str]:
        """The feature names in vector order."""
        return list(self.stored_columns)

    def model_inputs(self) -> DataFrame:
        """Select the keys, the target and the columns that ``feature_vector`` reads."""
        return self._laid_out(*DUMMY_COLUMNS)

    def staged_inputs(self) -> DataFrame:
        """Materialize ``model_inputs``. Row-level features are recomputed on read instead of being stored."""
        inputs_df = self.model_inputs()
        derived_columns = _row_level_features() | median_flag_columns(
            self.encodings.medians
        )
        return (
            materialize(inputs_df.drop(*derived_columns))
            .withColumns(derived_columns)
            .select(*map(quoted, inputs_df.columns))
        )

    def wide(self) -> DataFrame:
        """Return the features with one boolean column per dummy, followed by the original categorical columns."""
        return self._laid_out(
            *alias_columns(self.encodings.levels.columns()),
            then=[*self.spec.mean_encoded, *DUMMY_COLUMNS],
        )

    def compact(self) -> DataFrame:
        """Return the features with the active dummies in one array column, so the schema does not depend on the data."""
        return self._laid_out(
            self.encodings.levels.set_dummies(self.sales).alias("dummies")
        )

    def _laid_out(self, *dummies: Column | str, then: Sequence[str] = ()) -> DataFrame:
        base_columns = [*self.spec.identity, *PRODUCT_DAY, TARGET]
        return self.sales.select(
            *base_columns,
            *self.spec.features_before_dummies,
            *dummies,
            *FEATURES_AFTER_DUMMIES,
            *then,
        )

    def save_names(self, output_dir: str) -> None:
        """Write the feature names in vector order."""
        rows = [
            (position, *names)
            for position, names in enumerate(self.stored_columns.items())
        ]
        names_df = create_small_df(
            self.sales.sparkSession,
            rows,
            "position int, feature string, column_name string",
        )
        names_df.write.parquet(f"{output_dir}/feature_names")

    def save(self, output_dir: str) -> FeatureTable:
        """Write the wide table with its feature names and lookups, and return it as read back."""
        wide_df = self.wide()
        quantity_lags = [
            lag_name("quantity_sold", lag) for lag in self.spec.history.lags
        ]
        low_cardinality_columns = [
            *MEASURE_COLUMNS,
            *quantity_lags,
            *MEAN_FEATURES,
            "profit_margin",
        ]
        saved_df, _, _ = run_concurrently(
            self.sales.sparkSession,
            lambda: write_compressed(
                wide_df, f"{output_dir}/features", low_cardinality_columns
            ),
            lambda: self.encodings.save(f"{output_dir}/lookups"),
            lambda: self.save_names(output_dir),
        )
        return replace(self, sales=saved_df)

    @classmethod
    def load(
        cls, spark: SparkSession, input_dir: str, spec: FeatureSpec = STANDARD_FEATURES
    ) -> FeatureTable:
        """Load a feature table written by ``save``."""
        encodings = Encodings.load(spark, f"{input_dir}/lookups", spec.mean_encoded)
        return cls(spark.read.parquet(f"{input_dir}/features"), encodings, spec)


def build_features(
    sales_df: DataFrame,
    spec: FeatureSpec = STANDARD_FEATURES,
    encodings: Encodings | None = None,
    wanted: Column | None = None,
) -> FeatureTable:
    """Build features for all products with a global time index. Encodings are fitted on ``sales_df`` unless provided.

    The sales are shuffled once; all other statistics come from aggregates.
    ``wanted`` filters the output rows without changing the feature values they have in the full dataset.
    """
    if wanted is None:
        return _build_feature_table(
            sales_df, sales_df, spec, encodings, partial(plan_history, time_index=True)
        )
    add_history = partial(
        history_of_wanted, history=spec.history, identity=spec.identity, wanted=wanted
    )
    return _build_feature_table(
        sales_df, sales_df, spec, encodings, lambda *_: add_history
    )


def build_product_features(
    sales_df: DataFrame,
    product_id: int | None = None,
    spec: FeatureSpec = STANDARD_FEATURES,
    encodings: Encodings | None = None,
) -> FeatureTable:
    """Build features for one product, or for each product independently, with a per-product time index.

    Unless provided, encodings are fitted on the sales of all products.
    """
    selected_df = (
        sales_df
        if product_id is None
        else sales_df.filter(F.col("product_id") == product_id)
    )
    return _build_feature_table(
        selected_df,
        sales_df,
        spec,
        encodings,
        partial(plan_history, position="time_index"),
    )


def build_model_features(
    sales_df: DataFrame,
    product_id: int | None,
    spec: FeatureSpec = STANDARD_FEATURES,
    encodings: Encodings | None = None,
    wanted: Column | None = None,
) -> FeatureTable:
    """Build features for a single-product model, or for a global model if ``product_id`` is None."""
    if product_id is None:
        return build_features(sales_df, spec, encodings, wanted)
    features = build_product_features(sales_df, product_id, spec, encodings)
    return (
        features
        if wanted is None
        else replace(features, sales=features.sales.filter(wanted))
    )


def _build_feature_table(
    selected_df: DataFrame,
    all_sales_df: DataFrame,
    spec: FeatureSpec,
    prefit_encodings: Encodings | None,
    history_planner: Callable[[DataFrame, History, Sequence[str]], WindowTransform],
) -> FeatureTable:
    """Build features for the complete rows of ``selected_df``. Row-level features come last to avoid shuffling them."""

    def resolve_encodings() -> tuple[Encodings, PackedLevels]:
        encodings = prefit_encodings or Encodings.fit(
            spec.with_extra_columns(all_sales_df), spec.mean_encoded
        )
        return encodings, (
            PackedLevels({}) if prefit_encodings else encodings.packed_levels()
        )

    spark, selected_df = selected_df.sparkSession, spec.with_extra_columns(selected_df)
    add_history, (encodings, packer) = run_concurrently(
        spark,
        lambda: history_planner(selected_df, spec.history, spec.identity),
        resolve_encodings,
    )
    history_df = packer.unpack(add_history(packer.pack(selected_df)))
    history_df = history_df.select(
        *map(quoted, dict.fromkeys([*selected_df.columns, *history_df.columns]))
    )
    encoded_df = encodings.apply(
        history_df.filter(is_complete(spec.history)),
        spec.identity,
        keyed_like=selected_df,
    )
    if prefit_encodings:
        encoded_df = prefit_encodings.levels.attach(
            encoded_df, spec.identity, keyed_like=selected_df
        )
    return FeatureTable(encoded_df.withColumns(_row_level_features()), encodings, spec)


def _row_level_features() -> dict[str, Column]:
    return calendar_columns(F.col("sale_date")) | financial_columns()


def get_seed_rows(features_df: DataFrame) -> DataFrame:
    """Return each product's latest feature row, which seeds its forecast."""
    return get_last_n_rows(features_df, ["product_id"], ["time_index"]).drop("recency")


def get_stored_seed_rows(features_df: DataFrame) -> DataFrame:
    """Run ``get_seed_rows`` on a stored table. A two-column scan prunes nearly all other rows before the sort."""
    latest_keys_df = materialize(
        features_df.groupBy("product_id").agg(F.max("time_index").alias("time_index"))
    )
    candidates_df, _ = split_by_bloom_filter(
        features_df, latest_keys_df, latest_keys_df.columns
    )
    return get_seed_rows(candidates_df)


def get_global_seed_row(features_df: DataFrame) -> DataFrame:
    """Return the latest feature row overall, which seeds a forecast that is not product-specific."""
    return features_df.orderBy(F.desc("time_index")).limit(1)


def feature_vector(df: DataFrame, feature_names: Sequence[str]) -> Column:
    """Assemble ``feature_columns`` into a single array column."""
    return F.array(*feature_columns(df, feature_names).values()).cast("array<double>")


def feature_columns(df: DataFrame, feature_names: Sequence[str]) -> dict[str, Column]:
    """Return the requested features of ``df`` cast to double, keyed by positional column name.

    A calendar feature or dummy missing from ``df`` is derived from the sale date or from its categorical column.
    """
    available_columns = set(df.columns)
    expressions = {
        name: _feature_value(name, available_columns) for name in feature_names
    }
    missing_features = [name for name, expr in expressions.items() if expr is None]
    if missing_features:
        raise MissingColumnsError(
            f"the input lacks the model feature(s) {', '.join(missing_features)}"
        )
    return {
        f"_feature_{index}": expr.cast("double")
        for index, expr in enumerate(expressions.values())
    }


def _feature_value(name: str, available_columns: set[str]) -> Column | None:
    if name in available_columns:
        return quoted(name)
    if name in CALENDAR_FEATURES and "sale_date" in available_columns:
        return CALENDAR_FEATURES[name](F.col("sale_date"))
    for source in DUMMY_COLUMNS:
        if name.startswith(f"{source}_") and source in available_columns:
            return F.col(source).eqNullSafe(name.removeprefix(f"{source}_"))
    return None
