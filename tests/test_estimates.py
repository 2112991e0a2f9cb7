"""Tests that approximate aggregates stay within their documented error bounds."""

from collections import defaultdict

import pytest

from tests import made_up
from tests.brute_force import typed
from tests.compare import assert_rows_equal, run_statement
from tillcast.plans.evaluation import BAND_QUANTILES, approx_error_bands
from tillcast.plans.profiling import approx_level_counts, approx_medians


@pytest.fixture(scope="module")
def many_sales(awkward_tables):
    """Return sales with high enough cardinality that the sketches are no longer exact."""
    base_sale = made_up.make_sale(0)
    overrides = [
        {
            "sale_id": 10**6 + n,
            "sales_rep": f"rep {n}",
            "sales_amount": n * 7919 % 60_013 / 4,
        }
        for n in range(60_000)
    ]
    return awkward_tables["sale_history"] + [
        base_sale | override for override in overrides
    ]


@pytest.fixture(scope="module")
def many_dir(tmp_path_factory, awkward_tables, many_sales):
    return made_up.write_tables(
        tmp_path_factory.mktemp("many"), **awkward_tables | {"sale_history": many_sales}
    )


def test_approx_medians_split_values_evenly(spark, many_dir, many_sales):
    rows = approx_medians(spark, many_dir).collect()
    assert [row.column_name for row in rows] == ["sales_amount", "quantity_sold"]
    for row in rows:
        values = [
            sale[row.column_name]
            for sale in map(typed, many_sales)
            if sale[row.column_name] is not None
        ]
        n_below = sum(v < row.approx_median for v in values)
        n_above = sum(v > row.approx_median for v in values)
        assert (row.n_values, row.n_below, row.n_above) == (
            len(values),
            n_below,
            n_above,
        )
        assert max(n_below, n_above) <= 0.501 * len(values) + 1


def test_approx_level_counts_are_within_five_percent(spark, many_dir, many_sales):
    rows = approx_level_counts(spark, many_dir).collect()
    assert len(rows) == 8
    for row in rows:
        values = [
            sale[row.column_name]
            for sale in many_sales
            if sale[row.column_name] is not None
        ]
        assert row.n_values == len(values)
        assert row.approx_levels == pytest.approx(len(set(values)), rel=0.05)


def test_error_bands_match_residual_quantiles(spark, many_dir):
    residuals_by_product = defaultdict(list)
    scored_sales = run_statement("scored_sales", many_dir)
    for sale in scored_sales.select(
        ["product_id", "sales_amount", "prediction"]
    ).to_pylist():
        if sale["product_id"] is not None and sale["sales_amount"] is not None:
            residuals_by_product[sale["product_id"]].append(
                sale["sales_amount"] - sale["prediction"]
            )
    rows = approx_error_bands(spark, many_dir).collect()
    assert {row.product_id: row.n_rows for row in rows} == {
        product_id: len(residuals)
        for product_id, residuals in residuals_by_product.items()
    }
    for row in rows:
        residuals = residuals_by_product[row.product_id]
        assert min(residuals) <= row.p05 <= row.p50 <= row.p95 <= max(residuals)
        for name, quantile in BAND_QUANTILES.items():
            assert (
                sum(value < row[name] for value in residuals)
                <= (quantile + 0.01) * len(residuals) + 1
            )
            assert (
                sum(value > row[name] for value in residuals)
                <= (1.01 - quantile) * len(residuals) + 1
            )


def test_estimates_handle_empty_input(spark, empty_dir):
    assert_rows_equal(
        approx_medians(spark, empty_dir),
        [(name, 0, None, 0, 0) for name in ("sales_amount", "quantity_sold")],
    )
    assert [row[1:] for row in approx_level_counts(spark, empty_dir).collect()] == [
        (0, 0)
    ] * 8
    assert approx_error_bands(spark, empty_dir).isEmpty()
