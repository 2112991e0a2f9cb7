"""Brute-force Python reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import date


def typed(raw: dict) -> dict:
    row = raw | {
        name: None
        for name, value in raw.items()
        if isinstance(value, float) and not math.isfinite(value)
    }
    date_match = re.fullmatch(
        r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", row["sale_date"] or ""
    )
    try:
        return row | {
            "sale_date": date_match
            and date(int(date_match[3]), int(date_match[1]), int(date_match[2]))
        }
    except ValueError:
        return row | {"sale_date": None}


def build_daily_series(raw_sales: list[dict]) -> dict[int, list[dict]]:
    sales = [
        row
        for row in map(typed, raw_sales)
        if row["product_id"] is not None and row["sale_date"]
    ]
    series = defaultdict(list)
    for row in sorted(sales, key=lambda row: (row["sale_date"], row["sale_id"])):
        series[row["product_id"]].append(row)
    return series


def compute_latest_features(series: list[dict]) -> dict:
    latest = series[-1]
    features = latest | {
        "month": latest["sale_date"].month,
        "day_of_week": latest["sale_date"].weekday(),
    }
    for column, lag in [("sales_amount", 1), ("quantity_sold", 1), ("sales_amount", 7)]:
        features[f"{column}_lag_{lag}"] = (
            series[-1 - lag][column] if len(series) > lag else None
        )
    return features | {
        f"region_{name}": int(latest["region"] == name)
        for name in ("North", "South", "West")
    }


class Walker:
    """Tree ensemble predictor that traverses each tree from root to leaf."""

    def __init__(self, base_score: float, nodes: list[dict]):
        self.base_score = base_score
        self.nodes = {(node["tree_no"], node["node_no"]): node for node in nodes}
        self.trees = {node["tree_no"] for node in nodes}

    @classmethod
    def newest(cls, tables: dict[str, list[dict]]) -> Walker:
        model = max(
            tables["saved_models"],
            key=lambda model: (model["saved_at"], model["model_id"]),
        )
        nodes = [
            node
            for node in tables["model_nodes"]
            if node["model_id"] == model["model_id"]
        ]
        return cls(model["base_score"], nodes)

    def predict(self, features: dict) -> float:
        prediction = self.base_score
        for tree in self.trees:
            node = self.nodes[tree, 1]
            while node["feature"] is not None:
                value = features[node["feature"]]
                goes_left = (
                    node["missing_left"]
                    if value is None
                    else value < node["node_value"]
                )
                node = self.nodes[tree, 2 * node["node_no"] + (not goes_left)]
            prediction += node["node_value"]
        return prediction

    def forecast(self, features: dict, steps: int) -> list[float]:
        predictions = [self.predict(features)]
        while len(predictions) < steps:
            predictions.append(
                self.predict(
                    features
                    | {
                        "sales_amount_lag_1": predictions[-1],
                        "quantity_sold_lag_1": predictions[-1],
                    }
                )
            )
        return predictions


def root_mean_square(errors) -> float:
    errors = list(errors)
    return math.sqrt(sum(error * error for error in errors) / len(errors))
