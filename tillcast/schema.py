"""The columns of a sale and the part that each plays in a model."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillcast.errors import MissingColumnsError


class SaleField(NamedTuple):
    name: str
    csv_header: str
    type: str


# The fields of a sale: column name, header in CSV exports, and type once loaded.
SALE_FIELDS = (
    SaleField("product_id", "Product_ID", "bigint"),
    SaleField("sale_date", "Sale_Date", "date"),
    SaleField("sales_rep", "Sales_Rep", "string"),
    SaleField("region", "Region", "string"),
    SaleField("sales_amount", "Sales_Amount", "double"),
    SaleField("quantity_sold", "Quantity_Sold", "bigint"),
    SaleField("product_category", "Product_Category", "string"),
    SaleField("unit_cost", "Unit_Cost", "double"),
    SaleField("unit_price", "Unit_Price", "double"),
    SaleField("customer_type", "Customer_Type", "string"),
    SaleField("discount", "Discount", "double"),
    SaleField("payment_method", "Payment_Method", "string"),
    SaleField("sales_channel", "Sales_Channel", "string"),
    SaleField("region_and_sales_rep", "Region_and_Sales_Rep", "string"),
)
SALE_COLUMNS = tuple(field.name for field in SALE_FIELDS)
OPTIONAL_COLUMNS = ("region_and_sales_rep",)
REQUIRED_COLUMNS = tuple(name for name in SALE_COLUMNS if name not in OPTIONAL_COLUMNS)

SALE_KEY = ("sale_id",)
CSV_LINE_KEY = ("file_id", "line_no")
TIME_ORDER = ("sale_date", "product_id")
PRODUCT_DAY = ("product_id", "sale_date")

TARGET = "sales_amount"
MEASURE_COLUMNS = ("quantity_sold", "unit_cost", "unit_price", "discount")
LAGGED_COLUMNS = ("sales_amount", "quantity_sold")
DUMMY_COLUMNS = ("region", "customer_type", "payment_method", "sales_channel")
MEAN_ENCODED_COLUMNS = ("sales_rep", "product_category")


def require_columns(table: DataFrame, needed: Iterable[str], description: str) -> None:
    """Stop with an error that names every needed column which ``table`` lacks."""
    present = set(table.columns)
    absent = [name for name in needed if name not in present]
    if absent:
        raise MissingColumnsError(
            f"{description} lacks the column(s) {', '.join(absent)}"
        )
