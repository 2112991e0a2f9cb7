"""Generators for small test input tables. All names, sales, files, requests and corrupt values are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.schema import SALE_FIELDS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.string(),
}
_TIMESTAMP_TYPE = pa.timestamp("us")
_SALE_SCHEMA = {
    "sale_id": pa.int64(),
    **{field.name: _ARROW_TYPES[field.type] for field in SALE_FIELDS},
}
_REQUEST_SCHEMA = {
    "request_id": pa.int64(),
    "received_at": _TIMESTAMP_TYPE,
    "body": pa.string(),
}
_ENTRY_LIST_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
SCHEMAS = {
    "sale_history": _SALE_SCHEMA,
    "sale_feed": {
        "delivery_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        **_SALE_SCHEMA,
    },
    "sale_exports": {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "dropped_at": _TIMESTAMP_TYPE,
        "content": pa.string(),
    },
    "forecast_requests": _REQUEST_SCHEMA,
    "predict_requests": _REQUEST_SCHEMA,
    "training_runs": {
        **dict.fromkeys(["run_id", "experiment", "run_name"], pa.string()),
        **{
            "product_id": pa.int64(),
            "status": pa.string(),
            "started_at": _TIMESTAMP_TYPE,
            "ended_at": _TIMESTAMP_TYPE,
        },
        **{"params": _ENTRY_LIST_TYPE, "tags": _ENTRY_LIST_TYPE},
    },
    "run_metrics": {
        **{"run_id": pa.string(), "metric": pa.string(), "step": pa.int32()},
        **{"metric_value": pa.float64(), "logged_at": _TIMESTAMP_TYPE},
    },
    "saved_models": {
        **{
            "model_id": pa.int64(),
            "saved_at": _TIMESTAMP_TYPE,
            "model_type": pa.string(),
            "booster": pa.string(),
        },
        **{
            "n_estimators": pa.int32(),
            "max_depth": pa.int32(),
            "learning_rate": pa.float64(),
        },
        **{"base_score": pa.float64(), "feature_names": pa.list_(pa.string())},
    },
    "model_nodes": {
        **{
            "model_id": pa.int64(),
            "tree_no": pa.int32(),
            "node_no": pa.int32(),
            "feature": pa.string(),
        },
        **{
            "node_value": pa.float64(),
            "missing_left": pa.bool_(),
            "gain": pa.float64(),
        },
    },
}

FIRST_DAY = date(2023, 12, 1)
HOT_PRODUCT_ID = 1055

# Split thresholds include values that occur in the sales data, to catch ties that take the wrong branch.
THRESHOLDS = {
    "quantity_sold": [3, 10, 20.5],
    "unit_cost": [20, 35.5],
    "unit_price": [50, 75, 90],
    "discount": [0.05, 0.1],
    "month": [2, 3, 12],
    "day_of_week": [1, 4.5, 6],
    "sales_amount_lag_1": [300, 700, 900, 1000, 1100, 1500],
    "quantity_sold_lag_1": [10, 950, 1050],
    "sales_amount_lag_7": [400, 950, 1050],
    "region_North": [0.5, 1],
    "region_South": [0.5],
    "region_West": [0.5, 0],
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), path)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def format_date(day: date) -> str:
    return f"{day.month}/{day.day}/{day.year}"


def make_sale(sale_id: int, **overrides) -> dict:
    """Build a valid sale with an amount derived from its price and quantity, then apply any overrides."""
    rng = random.Random(sale_id)
    quantity = rng.randint(1, 30)
    price = rng.choice([40.0, 50.0, 75.0, 99.5])
    return {
        "sale_id": sale_id,
        "product_id": HOT_PRODUCT_ID,
        "sale_date": format_date(FIRST_DAY + timedelta(abs(sale_id) % 1000 // 4)),
        "sales_rep": rng.choice(["Ada", "Bo", "Cy"]),
        "region": rng.choice(["East", "North", "South", "West"]),
        "sales_amount": round(quantity * price * rng.uniform(0.9, 1.1), 2),
        "quantity_sold": quantity,
        "product_category": rng.choice(["Audio", "Toys"]),
        "unit_cost": rng.choice([20.0, 30.0, 45.0]),
        "unit_price": price,
        "customer_type": rng.choice(["New", "Returning"]),
        "discount": rng.choice([0.0, 0.05, 0.1]),
        "payment_method": rng.choice(["Card", "Cash"]),
        "sales_channel": "Online",
        "region_and_sales_rep": None,
        **overrides,
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables with edge cases and skew: one product and one day each have a third of the sales."""
    rng = random.Random(seed)
    ids = rng.sample(range(-200, 5000), 1500) + [2**63 - 1, -(2**63)]
    history = [_generate_edge_case_sale(rng, sale_id) for sale_id in ids]
    history += [
        {**sale, "sale_id": 6000 + index} for index, sale in enumerate(history[:20])
    ]
    runs, metrics = _generate_runs(rng)
    models, nodes = _generate_models(rng)
    return {
        "sale_history": history,
        "sale_feed": _generate_sale_feed(rng, history),
        "sale_exports": _generate_exports(rng),
        "forecast_requests": _generate_requests(
            rng, days=["1", "7", "45", "400", "0", "-3", "2.5", '"7"', "null", "9" * 8]
        ),
        "predict_requests": _generate_requests(
            rng,
            region=[
                '"North"',
                '"West"',
                '"north"',
                '""',
                '"So\\u0075th"',
                '"$"',
                "5",
                "null",
            ],
            quantity=["25", "3", "10", "0", "-2", "1.0", '"4"'],
        ),
        "training_runs": runs,
        "run_metrics": metrics,
        "saved_models": models,
        "model_nodes": nodes,
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2023, 11, 25) + timedelta(
        days=rng.randrange(150), hours=rng.choice([0, 0, 2, 23])
    )


def _generate_edge_case_sale(rng: random.Random, sale_id: int) -> dict:
    day = FIRST_DAY + timedelta(90 if rng.random() < 1 / 3 else rng.randrange(130))
    row = make_sale(
        rng.randrange(10**9),
        product_id=rng.choices(
            [HOT_PRODUCT_ID, 0, -4, None, rng.randrange(1, 30)], [35, 25, 15, 15, 10]
        )[0],
        sale_date=rng.choice([format_date(day), f"{day:%m/%d/%Y}"]),
    )
    numeric_cases = [None, math.nan, math.inf, -math.inf, 0.0, -12.5]
    edge_cases = {
        "sale_date": [
            None,
            "",
            "2/30/2024",
            "2024-02-03",
            "2/3/24",
            "2/3/2024 0:00",
            "2/3/2024\n",
            "1/1/1500",
        ],
        "sales_rep": [
            None,
            "",
            "ada",
            "Ada ",
            'Lee, "Jo"',
            f"Rare {rng.randrange(40)}",
        ],
        "product_category": [None, "", "Caf\u00e9", "Cafe\u0301", "x" * 5000],
        "region": [None, "", "north", "West ", "\uff2e", "\U0001f30d"],
        "customer_type": [None, "new"],
        "payment_method": [None, "Tel. `Order`"],
        "sales_channel": [None],
        "quantity_sold": [None, 0, -3],
        "region_and_sales_rep": ["North-Ada"],
        **{
            "sales_amount": numeric_cases,
            "unit_cost": numeric_cases,
            "unit_price": numeric_cases,
            "discount": [*numeric_cases, 15.0],
        },
    }
    overrides = {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < 0.03
    }
    return row | {"sale_id": sale_id} | overrides


def _generate_sale_feed(rng: random.Random, history: list[dict]) -> list[dict]:
    """Generate inserts, updates, no-op updates, timestamp ties, duplicates and a product that loses all its sales."""
    target_ids = [row["sale_id"] for row in history if row["product_id"] != -4][
        :80
    ] + list(range(7000, 7150))
    versions = [
        _generate_edge_case_sale(rng, rng.choice(target_ids)) for _ in range(400)
    ]
    versions = [row for row in versions if row["product_id"] != -4]
    versions += [row for row in history[-20:] if not row["product_id"]]
    versions += [
        {**row, "product_id": 99, "region": "Central"}
        for row in history[100:]
        if row["product_id"] in (5, 6)
    ]
    delivery_ids = rng.sample(range(10_000), len(versions))
    feed = [
        {
            **row,
            "delivery_id": delivery_id,
            "received_at": datetime(2025, 1, 1)
            + timedelta(hours=12 * rng.randrange(9)),
        }
        for row, delivery_id in zip(versions, delivery_ids, strict=True)
    ]
    feed += rng.sample(feed, 30)
    rng.shuffle(feed)
    return feed


def format_csv(sales: list[dict], fields=SALE_FIELDS, ending: str = "\n") -> str:
    def format_cell(value) -> str:
        text = "NA" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text
        )

    lines = [",".join(field.csv_header for field in fields)]
    return ending.join(
        lines
        + [",".join(format_cell(row[field.name]) for field in fields) for row in sales]
    )


def _generate_exports(rng: random.Random) -> list[dict]:
    def generate_sales(count: int) -> list[dict]:
        return [_generate_edge_case_sale(rng, 0) for _ in range(count)]

    duplicate_csv = format_csv(generate_sales(150)) + "\n"
    edge_case_lines = [
        "1,2.5,a",
        "",
        "+7,1e3",
        '"8","","x""y"',
        "3 pcs,1",
        "1,$40",
        '1,"12,5"',
        "1,1e999",
        "1, 2",
        "1,.5,5.",
    ]
    edge_case_lines += [
        "9" * 19 + ",1",
        "1,2,3,4,5,6",
        '1,"open',
        '1,2,a"b',
        '1,2,"a"b',
        "Product_ID,Sales_Amount",
        ",",
        " ",
    ]
    contents = [
        duplicate_csv,
        duplicate_csv,
        "\ufeff"
        + format_csv(
            generate_sales(400), rng.sample(SALE_FIELDS, len(SALE_FIELDS)), "\r\n"
        )
        + "\r\n",
        format_csv(generate_sales(20), SALE_FIELDS[:-3]),
        "\n".join(
            [
                'Product_ID,"Sales_Amount",Note,Product_ID,',
                *edge_case_lines,
                '1,2,"' + 'a,""' * 20_000 + '"',
            ]
        ),
        'Product_ID,"Sale_Date\n1\n',
        "Sales_Rep,Store\nA\rB,1\r\nC,2\r",
        "\nx\n",
        format_csv([]),
        "",
        None,
    ]
    return [
        {
            "file_id": index - 2,
            "file_name": "shop/../a b.csv",
            "dropped_at": _random_timestamp(rng),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _generate_requests(rng: random.Random, **field_values: list[str]) -> list[dict]:
    field_values["product_id"] = [
        "1055",
        "1055",
        '"1055"',
        '"01055"',
        "0",
        "-4",
        "7",
        '"-4"',
        "404",
        "null",
        '""',
        "[1]",
    ]
    bodies = [
        None,
        "",
        "null",
        "[{}]",
        "product_id=1",
        '{"days": 3',
        "{}",
        '{"x": {"days": -1, "product_id": "a"}}',
    ]
    for _ in range(300):
        json_fields = [
            f'"{name}": {rng.choice(values)}'
            for name, values in field_values.items()
            if rng.random() < 0.9
        ]
        bodies.append("{" + ", ".join(json_fields) + "}")
    requests = [
        {"request_id": index, "received_at": _random_timestamp(rng), "body": body}
        for index, body in enumerate(bodies)
    ]
    return requests + rng.sample(requests, 20)


def _generate_runs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def generate_params() -> list[dict] | None:
        names = rng.choices(
            ["n_estimators", "max_depth", "learning_rate", "Max_Depth", None],
            k=rng.randrange(5),
        )
        return [
            {"name": name, "value": rng.choice(["5", "5.0", None])} for name in names
        ] or None

    runs = [
        {
            "run_id": f"run-{index}",
            "experiment": rng.choice(["weekly", "weekly", "Weekly", ""]),
            "run_name": "run",
            "product_id": rng.choice([None, 1]),
            "status": rng.choice(
                ["FINISHED", "FINISHED", "FINISHED", "FAILED", "RUNNING"]
            ),
            "started_at": datetime(2024, 1, 1, microsecond=rng.randrange(3)),
            "params": generate_params(),
        }
        for index in range(120)
    ]
    metrics = [
        {
            "run_id": f"run-{rng.randrange(125)}",
            "metric": rng.choice(
                [
                    "RMSE",
                    "RMSE",
                    "rmse",
                    "MAE",
                    "MSE",
                    "R2",
                    "MAPE",
                    "train_rmse",
                    "train_rmse",
                ]
            ),
            "step": rng.choice([0, 0, 0, 1, 5]),
            "metric_value": rng.choice([0.0, 1.0, 2.0, 2.5, math.nan, math.inf]),
            "logged_at": datetime(2024, 1, rng.randint(1, 2)),
        }
        for _ in range(3000)
    ]
    return runs, metrics


def generate_tree(
    rng: random.Random, features: list[str], depth: int, node_no: int = 1
) -> list[dict]:
    """Generate the nodes of a random tree. Some leaves are pruned splits whose children are still included."""
    node = {"node_no": node_no, "missing_left": rng.random() < 0.5}
    if depth == 0 or rng.random() < 0.1:
        return [
            {
                **node,
                "feature": None,
                "node_value": rng.randint(-400, 400) / 4,
                "gain": 0.0,
            }
        ]
    feature = rng.choice(features)
    node |= {
        "feature": feature,
        "node_value": rng.choice(THRESHOLDS[feature]),
        "gain": rng.randint(1, 99) / 2,
    }
    if rng.random() < 0.05:
        node |= {"feature": None, "node_value": rng.randint(-400, 400) / 4}
    children = [
        generate_tree(rng, features, depth - 1, 2 * node_no + branch)
        for branch in (0, 1)
    ]
    return [node, *children[0], *children[1]]


def _generate_models(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Generate four models: one with single-leaf trees, one saved at midnight, and two tied for latest (one deep)."""
    model_specs = [
        (7, datetime(2023, 12, 20, 2), [], 2, 0),
        (0, datetime(2024, 1, 15), ["unit_price", "sales_amount_lag_1"], 3, 2),
        (2, datetime(2024, 2, 29, 2), list(THRESHOLDS), 4, 3),
        (
            3,
            datetime(2024, 2, 29, 2),
            rng.sample(list(THRESHOLDS), len(THRESHOLDS)),
            9,
            7,
        ),
    ]
    models, nodes = [], []
    for model_id, saved_at, features, n_trees, depth in model_specs:
        models.append(
            {
                "model_id": model_id,
                "saved_at": saved_at,
                "model_type": "boosted_trees",
                "n_estimators": n_trees,
            }
            | {
                "max_depth": depth or None,
                "base_score": 1000.0,
                "feature_names": features,
            }
        )
        for tree_no in range(n_trees):
            tree = generate_tree(rng, features, depth)
            nodes += [
                {"model_id": model_id, "tree_no": tree_no, **node} for node in tree
            ]
    rng.shuffle(nodes)
    return models, nodes
