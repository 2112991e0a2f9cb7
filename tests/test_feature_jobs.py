"""Tests for the outputs and parameters of the ingestion and feature jobs."""

import itertools
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.brute_force import typed
from tests.compare import assert_matches_statement, assert_rows_equal
from tillcast.errors import MissingColumnsError, TillcastError
from tillcast.operators.encoding import Encodings
from tillcast.operators.features import FeatureSpec, build_features, feature_vector
from tillcast.operators.series import History
from tillcast.plans.datasets import stage_row_counts
from tillcast.plans.feature_tables import (
    feature_table_build,
    feature_table_extra_columns,
    feature_table_one_product,
    features_from_csv_folder,
    forecast_seed_rows,
    wide_features_from_csv_folder,
)
from tillcast.plans.ingest import ingest_csv_folder
from tillcast.plans.sale_features import (
    encode_new_sales,
    fitted_lookups,
    one_hot_encoding,
)
from tillcast.plans.updates import feature_table_refresh, sales_feed_merge
from tillcast.schema import SALE_FIELDS, SaleField
from tillcast.sources.csv_lines import WHOLE_FILE_BYTES_SETTING, read_folder_lines
from tillcast.sources.outputs import Output
from tillcast.sources.sales_csv import parse_lines
from tillcast.sources.tables import (
    MAX_COLUMNS_SETTING,
    read_sales,
    read_table,
    cast_sales,
)


def test_feature_table_is_written_with_dummies_names_lookups_and_quarantine(
    spark, awkward_dir, awkward_tables, tmp_path
):
    result = feature_table_build(spark, awkward_dir, tmp_path).collect()
    output = Output(spark, tmp_path)
    feature_names = output.read("feature_names").orderBy("position").collect()
    stored = {row.sale_id: row for row in output.read("features").collect()}
    dummies = [row for row in feature_names if row.feature != row.column_name]

    assert len(feature_names) == 33 + len(dummies)
    edge_case_names = {
        "region_North",
        "region_north",
        "region_West ",
        "payment_method_Tel. `Order`",
    }
    assert edge_case_names <= {dummy.feature for dummy in dummies}
    assert len(stored) == len(result) > 0
    for row in result:
        assert [
            dummy.feature for dummy in dummies if stored[row.sale_id][dummy.column_name]
        ] == row.dummies
    assert_matches_statement(output.read("lookups"), "fitted_lookups", awkward_dir)
    dated_rows = [
        row for row in awkward_tables["sale_history"] if row["sale_date"] is not None
    ]
    invalid_rows = [
        (row["sale_id"], row["sale_date"])
        for row in dated_rows
        if not typed(row)["sale_date"]
    ]
    assert_rows_equal(
        output.read("quarantine").select("sale_id", "sale_date"), invalid_rows
    )


@pytest.mark.parametrize(
    ("product", "expected"), [(0, [(90, 90, 1.0)]), (1, []), (404, [])]
)
def test_single_product_requires_91_sales_and_uses_global_encodings(
    spark, tmp_path, product, expected
):
    sales = [
        made_up.make_sale(i, product_id=0, sales_rep="Ada", sales_amount=91.0)
        for i in range(91)
    ]
    sales += [
        made_up.make_sale(i, product_id=1, sales_rep="Ada", sales_amount=-90.0)
        for i in range(100, 190)
    ]
    df = feature_table_one_product(
        spark, made_up.write_tables(tmp_path, sale_history=sales), product=product
    )
    assert_rows_equal(df.select("sale_id", "time_index", "sales_rep_encoded"), expected)


def test_lags_and_rolling_window_are_configurable(spark, tmp_path):
    amounts = [10.0, 20.0, 30.0, None, 50.0, 60.0]
    sales = [
        made_up.make_sale(i, sales_amount=amount) for i, amount in enumerate(amounts)
    ]
    spec = FeatureSpec(History(lags=(2,), rolling_rows=3))
    df = build_features(
        read_sales(spark, made_up.write_tables(tmp_path, sale_history=sales)), spec
    ).wide()
    expected = [(2, 10.0, 20.0), (4, 30.0, 40.0)]
    assert_rows_equal(
        df.select("sale_id", "sales_amount_lag_2", "sales_amount_rolling_mean_3"),
        expected,
    )
    with pytest.raises(TillcastError, match="lags must be positive"):
        History(lags=(0,))


def test_cast_sales_reports_missing_columns_unless_optional(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "sale_history")
    with pytest.raises(MissingColumnsError, match="region, unit_cost"):
        cast_sales(raw_df.drop("unit_cost", "region"))
    assert (
        cast_sales(raw_df.drop("region_and_sales_rep")).dtypes
        == cast_sales(cast_sales(raw_df)).dtypes
    )


def test_cardinality_limit_applies_only_to_jobs_that_add_one_hot_columns(
    spark, tmp_path
):
    history = [made_up.make_sale(i, region=f"r{i:05d}") for i in range(10_500)]
    feed = [
        made_up.make_sale(i, region=region, customer_type="New", payment_method="Card")
        | {"delivery_id": i}
        for i, region in enumerate(["r00000", "r10499", "r99999"])
    ]
    data_dir = made_up.write_tables(tmp_path, sale_history=history, sale_feed=feed)
    regions_df = (
        fitted_lookups(spark, data_dir)
        .filter("column_name = 'region'")
        .select("level", "value")
    )
    assert_rows_equal(regions_df, [(f"r{i:05d}", float(i)) for i in range(10_500)])
    assert (
        stage_row_counts(spark, data_dir).filter("stage = 'train'").first().n_features
        == 33 + 10_499 + 2
    )
    encoded_df = encode_new_sales(spark, data_dir).select(
        "delivery_id", "dummies", "unseen"
    )
    assert_rows_equal(
        encoded_df, [(0, [], []), (1, ["region_r10499"], []), (2, [], ["region"])]
    )
    assert forecast_seed_rows(spark, data_dir).first().dummies[0] == "region_r09999"
    with pytest.raises(TillcastError, match=MAX_COLUMNS_SETTING):
        one_hot_encoding(spark, data_dir)


@pytest.mark.parametrize("job", [one_hot_encoding, feature_table_extra_columns])
def test_added_column_limit_is_configurable(spark, awkward_dir, job):
    session = spark.newSession()
    session.conf.set(MAX_COLUMNS_SETTING, "1")
    with pytest.raises(TillcastError, match="too many"):
        job(session, awkward_dir)


def test_mean_encoding_supports_more_columns_than_fit_in_one_aggregation(
    spark, tmp_path
):
    history = [made_up.make_sale(i, sales_amount=10.0 * i) for i in range(3)]
    notes = {f"note_{i}": F.lit("same") for i in range(70)}
    sales_df = read_sales(
        spark, made_up.write_tables(tmp_path, sale_history=history)
    ).withColumns(notes)
    assert_rows_equal(
        Encodings.fit(sales_df, list(notes)).means.table,
        [(name, "same", 10.0, 3) for name in notes],
    )


def test_whole_file_and_split_reads_match_for_all_line_endings(spark, tmp_path):
    endings = list(
        itertools.product(
            ["\n", "\r\n", "\r", "\r\r\n"], ["", "\n", "\r\n", "\r", "\r\r", "\n\r"]
        )
    )
    for i, (separator, trailing) in enumerate(endings):
        (tmp_path / f"export-{i}.csv").write_bytes(
            f"Product_ID,Quantity_Sold\n1,2{separator}3,4{trailing}".encode()
        )
    split_session = spark.newSession()
    split_session.conf.set(WHOLE_FILE_BYTES_SETTING, "0")
    whole_rows, split_rows = (
        parse_lines(read_folder_lines(session, str(tmp_path))).collect()
        for session in (spark, split_session)
    )
    assert_rows_equal(whole_rows, split_rows)
    assert sorted(
        row.quantity_sold
        for row in whole_rows
        if row.file_id == endings.index(("\n", "\r"))
    ) == [2, 4]


def test_features_are_independent_of_csv_folder_path(spark, strained, tmp_path):
    tables = []
    for session, folder in (
        (spark, tmp_path / "here"),
        (strained, tmp_path / "some where" / "else"),
    ):
        folder.mkdir(parents=True)
        for shop in range(4):
            sales = [
                made_up.make_sale(30 * shop + i, sale_date="1/1/2024")
                for i in range(30)
            ]
            (folder / f"shop {shop}.csv").write_text(made_up.format_csv(sales))
        tables.append(features_from_csv_folder(session, str(folder)).collect())
    assert len(tables[0]) == 30
    assert_rows_equal(*tables)


def test_all_listed_features_including_extra_columns_can_be_vectorized(
    spark, sample_dir, tmp_path
):
    df = feature_table_extra_columns(spark, sample_dir, tmp_path)
    names = [
        row.feature for row in Output(spark, tmp_path).read("feature_names").collect()
    ]
    vectors = [row[0] for row in df.select(feature_vector(df, names)).collect()]
    nullable_features = {
        name
        for name, values in zip(names, zip(*vectors), strict=True)
        if None in values
    }
    assert nullable_features and all(
        name.startswith("extra_") for name in nullable_features
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "997")
    session.conf.set(WHOLE_FILE_BYTES_SETTING, "997")
    sales = [
        made_up.make_sale(i, quantity_sold="3 pcs" if i % 50 == 0 else i)
        for i in range(2, 300)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "shop one.csv").write_bytes(
        ("\ufeff" + made_up.format_csv(sales, ending="\r\n")).encode()
    )

    for _ in range(2):
        accepted_df = ingest_csv_folder(session, str(tmp_path / "in"), tmp_path / "out")
    output = Output(spark, tmp_path / "out")
    expected = [(i, i, made_up.HOT_PRODUCT_ID) for i in range(2, 300) if i % 50]
    assert_rows_equal(
        accepted_df.select("line_no", "quantity_sold", "product_id"), expected
    )
    assert output.read("sales/status=accepted").count() == len(expected)
    rejected_df = output.read("sales/status=rejected").select("line_no", "reason")
    assert_rows_equal(rejected_df, [(i, "bad_number") for i in range(50, 300, 50)])
    assert_rows_equal(
        output.read("counts"), [("accepted", 293), ("rejected", 5), ("columns", 14)]
    )


def test_unknown_csv_columns_become_typed_features(spark, tmp_path):
    extra_fields = [
        SaleField(name, name, "")
        for name in ("Store No", "store_no", "Freight", "Note")
    ]
    sales = [
        made_up.make_sale(i)
        | {"Store No": i, "store_no": -1, "Freight": i / 2, "Note": f"n{i % 2}"}
        for i in range(100)
    ]
    wide_csv = made_up.format_csv(sales[:95], [*SALE_FIELDS, *extra_fields])
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export-1.csv").write_text(
        wide_csv + "\n" + wide_csv.splitlines()[0]
    )
    (tmp_path / "in" / "export-2.csv").write_text(made_up.format_csv(sales[95:]))

    df = wide_features_from_csv_folder(spark, str(tmp_path / "in"), tmp_path / "out")
    types = {
        "extra_freight": "double",
        "extra_note": "string",
        "extra_store_no": "bigint",
        "extra_store_no_": "bigint",
    }
    types["extra_note_encoded"] = "double"
    assert {
        name: dtype for name, dtype in df.dtypes if name.startswith("extra_")
    } == types
    means = [
        fmean(sale["sales_amount"] for sale in sales[parity:95:2]) for parity in (0, 1)
    ]
    expected = [
        (n, n / 2, f"n{n % 2}", n, -1, means[n % 2]) if n < 95 else (n, *[None] * 5)
        for n in range(90, 100)
    ]
    assert_rows_equal(df.select("time_index", *types), expected)
    output = Output(spark, tmp_path / "out")
    assert set(types) - {
        row.feature for row in output.read("feature_names").collect()
    } == {"extra_note"}
    assert_rows_equal(
        output.read("counts"), [("raw", 101), ("rejected", 1), ("kept", 10)]
    )


@pytest.mark.parametrize("job", [sales_feed_merge, feature_table_refresh])
def test_incremental_load_matches_full_load_and_is_idempotent(
    spark, awkward_tables, awkward_dir, tmp_path, job
):
    first_batch = {
        "sale_history": awkward_tables["sale_history"],
        "sale_feed": awkward_tables["sale_feed"][200:],
    }
    job(
        spark, made_up.write_tables(tmp_path / "first", **first_batch), tmp_path / "out"
    )
    second_batch_dir = made_up.write_tables(
        tmp_path / "second", sale_feed=awkward_tables["sale_feed"][:200]
    )
    assert_matches_statement(
        job(spark, second_batch_dir, tmp_path / "out"), job.__name__, awkward_dir
    )
    assert_matches_statement(
        job(spark, awkward_dir, tmp_path / "out"), job.__name__, awkward_dir
    )
