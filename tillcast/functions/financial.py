"""Financial features derived from a single sale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINANCIAL_FEATURES = ("revenue", "profit_margin", "discount_amount", "net_revenue")


def financial_columns() -> dict[str, Column]:
    """Return the financial feature columns. Revenue is quantity times the billed amount, not the unit price."""
    amount = F.col("sales_amount")
    price = F.col("unit_price")
    discount_amount = amount * F.col("discount")
    return {
        "revenue": amount * F.col("quantity_sold"),
        "profit_margin": F.try_divide(price - F.col("unit_cost"), price),
        "discount_amount": discount_amount,
        "net_revenue": amount - discount_amount,
    }
