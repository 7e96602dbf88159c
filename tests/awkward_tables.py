"""Small test tables covering edge cases that commonly break jobs.

All data is synthetic, including the model responses and the malformed documents.
"""

import json
from datetime import datetime, timedelta
from itertools import count, cycle
from pathlib import Path
from random import Random

from batchward.sources import tables
from tests.support import INF, NAN, write_table

FIRST_ARRIVAL = datetime(2025, 6, 11, 2)
UNLISTED_BATCH = 99
PLACEHOLDER_ID = 9_999_999_999

EDGE_CASE_VALUES = {
    "customer_id": [None, 7, 7, 7, 8, 9, 2**53 + 1, 2**53],
    "order_total": [
        None,
        NAN,
        INF,
        -INF,
        -0.0,
        0.0,
        -12.5,
        -0.01,
        1e6,
        1e6 + 0.01,
        4e7,
        9e12,
    ],
    "item_count": [None, -3, 0, 1, 2, 2, 7],
    "payment_method": [None, "card", "card", "Card", " card", "", "chèque", "chèque"],
    "shipping_fee": [
        *(
            None,
            "4.95",
            " 4.95 ",
            "-0.005",
            "+7",
            "99999999.994",
            "99999999.995",
            "007.10",
        ),
        *("", "1e2", ".5", "7.", "4,95", "NaN", "4.95\n", "\t4.95", "٤"),
    ],
    "ship_date": [
        *(None, "2025-06-01", " 2024-02-29 ", "0001-01-01", "1582-10-10", "9999-12-31"),
        *(
            "",
            "2025-02-29",
            "0000-01-01",
            "2025-6-1",
            "2025-06-01T00:00",
            "2025-06-01\n",
        ),
    ],
    "note": [None, None, None, "", "two\nlines", "\U0001f4e6 parcel", "long " * 4000],
}

# The second value falls in the North American daylight saving time gap.
EDGE_CASE_ORDER_DATES = [None, datetime(2026, 3, 8, 2, 30), datetime(1899, 12, 31)]

# (row kind, row count) for each batch, ordered by batch id.
BATCH_SPECS = [
    *[
        ("sound", 20),
        ("sound", 20),
        ("messy", 25),
        ("sound", 18),
        ("constant", 7),
        ("empty", 0),
    ],
    *[
        ("messy", 30),
        ("gappy", 9),
        ("hot", 200),
        ("sound", 1),
        ("blank", 4),
        ("stale", 12),
    ],
    *[
        ("gappy", 15),
        ("messy", 20),
        ("skewed", 60),
        ("sound", 3),
        ("sound", 6),
        ("messy", 2),
    ],
    *[
        ("messy", 20),
        ("messy", 20),
        ("messy", 20),
        ("messy", 20),
        ("skewed", 30),
        ("sound", 2),
    ],
]

INPUT_PATHS = [
    "s3://lake.example/raw/a/orders.parquet",
    "s3://lake.example/raw/b/raw/",
    "s3://lake.example/raw/dépôt 1/x",
]
PATHS_OUTSIDE_RAW = ["s3://lake.example/RAW/a/x", "s3://lake.example"]

FIXES = {
    1: {"fix_type": "type_cast", "column_name": "shipping_fee", "to_type": "double"},
    2: None,
    3: {"fix_type": "fill_nulls", "column_name": "order_total"},
    4: {"fix_type": "deduplicate", "key_columns": []},
    5: {
        "fix_type": "filter_outliers",
        "column_name": "order_total",
        "outlier_method": "zscore",
    },
    6: {"fix_type": "remove_negatives", "column_name": "order_total"},
    7: {
        "fix_type": "deduplicate",
        "key_columns": ["order_total", "note"],
        "keep_which": "last",
    },
    8: {"fix_type": "fill_nulls", "column_name": "order_total", "strategy": "median"},
    9: {
        "fix_type": "deduplicate",
        "key_columns": ["order_id"],
        "column_name": "ignored",
    },
    10: {"fix_type": "deduplicate", "key_columns": ["order_id", None]},
    11: {"fix_type": "remove_negatives", "column_name": "order_total"},
    12: {"fix_type": "filter_outliers", "column_name": "item_count", "threshold": NAN},
    13: {"fix_type": "fill_nulls", "column_name": "item_count", "strategy": "constant"},
    14: {
        "fix_type": "remove_negatives",
        "column_name": "item_count",
        "negative_action": "absolute",
    },
    15: {"fix_type": "filter_outliers", "column_name": "order_total"},
    16: {"fix_type": "fill_nulls", "column_name": "note"},
    17: {"fix_type": "fill_nulls", "column_name": "order_total", "strategy": "Mean"},
    18: {"fix_type": "fill_nulls", "column_name": "order_total"},
    19: {"fix_type": "fill_nulls", "column_name": "item_count", "strategy": "mode"},
    20: {
        "fix_type": "remove_negatives",
        "column_name": "order_total",
        "negative_action": "zero",
    },
    21: {
        "fix_type": "fill_nulls",
        "column_name": "item_count",
        "strategy": "constant",
        "fill_value": -2.9,
    },
    22: {
        "fix_type": "fill_nulls",
        "column_name": "item_count",
        "strategy": "constant",
        "fill_value": 2.0**31,
    },
    23: {
        "fix_type": "filter_outliers",
        "column_name": "order_total",
        "outlier_method": "zscore",
        "threshold": 1.0,
    },
    UNLISTED_BATCH: {"fix_type": "fill_nulls", "column_name": "order_total"},
}


def make_response(
    action="AUTO_FIX", severity="low", confidence=0.9, cause="Blank  totals", **fix
) -> str:
    """Build a model response containing a JSON object surrounded by prose."""
    fields = {"root_cause": cause, "severity": severity, "recommended_action": action}
    body = json.dumps(
        fields | {"confidence_score": confidence, "fix_instructions": fix}, indent=1
    )
    return f"Here is what I found.\n{body}\nHope that helps."


def summary(total=20, failed=0, anomalies=0, rules=()) -> str:
    """Build a JSON run summary that reports each of ``rules`` as failed."""
    details = [
        {"rule": rule, "outcome": "Failed", "actual_value": "0.5"} for rule in rules
    ]
    counts = {"total_rules": total, "passed_rules": total - failed - anomalies}
    issues = {
        "failed_rules": failed,
        "anomalies_detected": anomalies,
        "anomaly_details": details,
    }
    return json.dumps(counts | issues)


MODEL_RESPONSES = [
    make_response(
        type="fill_nulls", column="order_total", strategy="constant", value=0
    ),
    make_response(
        "auto fix",
        "MED",
        "0.85",
        " blank totals",
        type="deduplicate",
        key_columns=["a", 1],
    ),
    make_response(
        "Fix",
        "hi",
        0.8,
        "Sign flipped",
        type="type_cast",
        threshold="3",
        key_columns="a",
    ),
    make_response(
        "autofix", "Lo", 0.7999, "sign FLIPPED", type=7, value=True, key_columns=[]
    ),
    make_response("alert only", key_columns=[None, ["a"]], threshold=2),
    make_response("auto-fix", " high ", "high", ""),
    make_response("isolate", "CRIT", 85, None),
    make_response("Revert", None, True, ["a", "list"]),
    make_response("notify", 3, "90%", "brace } inside {"),
    '{"severity": "low", "severity": "critical", "fix_instructions": {"keep": "a", "keep": "b"}}',
    '{"diagnosis": {"root_cause": "nested"}, "fix_instructions": "fill", "confidence_score": 1e0}',
    '{"severity": "low"} and {"severity": "high"}, likely a DUPLICATE',
    '{"severity": "low"}, {"severity": "high"}',
    '{"severity": "low"}] [{"severity": "high"}',
    "{'root_cause': 'single quotes around a Negative schema'}",
    '{"root_cause": "trailing comma", "type": 1,}',
    '{"root_cause": "cut off where values are missing',
    '{"confidence_score": NaN}',
    "} backwards {",
    "{}",
    '{"Severity": "high", "ROOT_CAUSE": "keys in another case"}',
    "   ",
    None,
]

SUMMARIES = [
    summary(),
    summary(),
    summary(0),
    summary(10, 1, rules=["min(a)"]),
    summary(7, 1, rules=["min(a)", "max(a)", "min(a)"]),
    summary(20, 2, 1, rules=["min(a)", "max(a)", "größe", "Zeta"]),
    summary(20, 0, 2, rules=["max(a)", "Zeta"]),
    summary(0, 3),
    "\n "
    + json.dumps(json.loads(summary(30, 1, rules=['say "a  b"\\'])), indent=2)
    + "\t",
    '{"failed_rules": 1, "extra": {"kept": [null, 1.50]}}',
    '{"failed_rules": 0, "failed_rules": 2, "anomalies_detected": 0, "total_rules": 40}',
    '{"failed_rules": "1", "anomalies_detected": 0}',
    '{"failed_rules": 1.0, "anomalies_detected": true, "anomaly_details": {"rule": "x"}}',
    '{"failed_rules": -1, "anomalies_detected": 0, "anomaly_details": [7, null, {"rule": 1},'
    ' {"rule": "Zeta", "outcome": "Anomaly", "actual_value": 3},'
    ' {"rule": "b", "outcome": "failed"}]}',
    summary(7, 1, rules=["min(a)"])[:-9],
    summary(7, 1) + " trailing",
    summary(7, 1).upper(),
    "null",
    f"[{summary(7, 1)}]",
    "",
    None,
]


def get_arrival_time(batch_id: int) -> datetime:
    """Return a batch's arrival time: two per day; 3 is late, 15 ties with 13, 12 is at midnight."""
    overrides = {
        3: get_arrival_day(7) + timedelta(hours=1),
        15: get_arrival_day(13),
        12: datetime(2025, 6, 16),
    }
    return overrides.get(batch_id, get_arrival_day(batch_id))


def get_arrival_day(batch_id: int) -> datetime:
    return FIRST_ARRIVAL + timedelta(days=(batch_id - 1) // 2)


def make_order_batches() -> list[dict]:
    paths = cycle(INPUT_PATHS)
    path_overrides = dict(zip((18, 24), PATHS_OUTSIDE_RAW, strict=True))
    return [
        {
            "batch_id": batch_id,
            "feed": "web" if batch_id % 2 else "Web ",
            "arrived_at": get_arrival_time(batch_id),
            "input_path": path_overrides.get(batch_id, next(paths)),
            "output_path": "s3://lake.example/checked",
        }
        for batch_id in range(1, len(BATCH_SPECS) + 1)
    ]


def landed_orders(rng: Random) -> list[dict]:
    row_ids, rows = count(2**53), []
    for batch_id, (kind, size) in [
        *enumerate(BATCH_SPECS, 1),
        (UNLISTED_BATCH, ("messy", 5)),
    ]:
        for index in range(size):
            row = {
                name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()
            }
            age = timedelta(hours=24 + 5 * index, microseconds=kind == "stale")
            valid_fields = {
                "order_id": 10 * batch_id + index,
                "order_total": round(rng.lognormvariate(3, 1), 2),
                "order_date": get_arrival_time(batch_id) - age,
            }
            row |= valid_fields | _make_row_overrides(
                kind, index, row | {"order_id": valid_fields["order_id"]}, rng
            )
            rows.append(row | {"row_id": next(row_ids), "batch_id": batch_id})
    rows.append(rows[45] | {"row_id": next(row_ids)})
    rows.append(
        rows[-1] | {"row_id": next(row_ids), "batch_id": 14, "item_count": -(2**31)}
    )
    return rows


def _make_row_overrides(
    kind: str, index: int, edge_case_row: dict, rng: Random
) -> dict:
    """Return the field overrides to apply to a valid row for this ``kind`` of batch."""
    if kind in ("messy", "hot"):
        order_ids = [
            None,
            PLACEHOLDER_ID,
            edge_case_row["order_id"] - 1,
            edge_case_row["order_id"],
        ]
        overrides = {
            "order_id": PLACEHOLDER_ID if kind == "hot" else rng.choice(order_ids),
            "order_total": edge_case_row["order_total"],
            "order_date": rng.choice(EDGE_CASE_ORDER_DATES),
        }
        return {name: value for name, value in overrides.items() if rng.random() < 0.4}
    return {
        "constant": {"order_total": 0.1 if index else None},
        "blank": {
            "order_id": None,
            "order_total": None,
            "order_date": None,
            "item_count": None,
        },
        "gappy": {} if index % 3 else {"order_total": None},
        "skewed": {} if index % 5 else {"order_total": 2e6 * 3.0 ** (index // 5)},
    }.get(kind, {})


def make_quality_rules() -> list[dict]:
    rules = [
        *[
            ("complete", c, None, None)
            for c in ("order_id", "note", "batch_id", "absent", None)
        ],
        *[
            ("unique", c, None, None)
            for c in ("order_id", "order_total", "note", "batch_id")
        ],
        *[("min", "order_total", bound, None) for bound in (0.0, None, NAN, -INF)],
        *[
            ("max", "order_total", 1e6, threshold)
            for threshold in (None, 0.8, 1.0, -1.0)
        ],
        ("unique", "payment_method", None, 0.1),
        ("complete", "order_total", 5.0, 2 / 3),
        ("max", "item_count", 1.5, None),
        ("min", "order_id", 0.0, None),
        ("Complete", "order_id", None, None),
    ]
    field_names = ("kind", "column_name", "bound", "threshold")
    rule_ids = count(1)
    return [
        {
            "rule_id": next(rule_ids),
            "feed": feed,
            **dict(zip(field_names, rule, strict=True)),
        }
        for feed, feed_rules in (
            ("web", rules),
            ("Web ", rules[::3]),
            ("silent", rules[:1]),
        )
        for rule in feed_rules
    ]


def make_fix_requests() -> list[dict]:
    """Build a request per ``FIXES`` entry, each superseding a valid one with the same timestamp."""
    superseded = {"fix_type": "remove_negatives", "column_name": "item_count"}
    return [
        {
            "request_id": 2 * batch_id + offset,
            "batch_id": batch_id,
            "requested_at": get_arrival_time(1),
            "fix": fix,
        }
        for batch_id, latest in FIXES.items()
        for offset, fix in enumerate((superseded, latest))
    ]


def make_batch_diagnoses() -> list[dict]:
    responses = [
        (1, make_response("isolate")),
        (3, make_response(severity="crit")),
        (4, make_response("isolate", cause="Half a day is absent")),
        (7, "The totals look negative."),
        (8, make_response("notify")),
        (8, make_response(type="fill_nulls", column="order_total")),
        (13, make_response(type="fill_nulls", column="no_such_column")),
        (16, make_response()),
        (17, make_response("revert", "critical")),
        (24, make_response(type="deduplicate", key_columns=["order_id"])),
        (UNLISTED_BATCH, make_response()),
    ]
    rows = [
        {
            "response_id": index,
            "batch_id": batch_id,
            "received_at": get_arrival_time(1),
            "diagnosis": text,
        }
        for index, (batch_id, text) in enumerate(responses)
    ]
    return rows + rows[2:6]


def _random_timestamp(rng: Random, days: int) -> datetime:
    """Pick a time on a six-hour grid, so ties and gaps of exactly a day or a week are common."""
    return datetime(2025, 5, 20) + timedelta(hours=6 * rng.randrange(4 * days))


def make_past_runs(rng: Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "dataset_id": rng.choice([1, 1, 1, 2, 3, run_id + 4]),
            "started_at": _random_timestamp(rng, 24),
            "input_path": rng.choice(INPUT_PATHS + PATHS_OUTSIDE_RAW),
            "summary_json": text,
        }
        for run_id, text in enumerate(SUMMARIES * 8)
    ]


def make_run_diagnoses(rng: Random, runs: list[dict]) -> list[dict]:
    delays = [timedelta(hours=h) for h in (-1, 0, 1, 2, 50)] + [
        timedelta(hours=2, microseconds=1)
    ]
    unknown_run = {"run_id": -1, "started_at": FIRST_ARRIVAL}
    rows = []
    for response_id, text in enumerate(MODEL_RESPONSES * 8):
        run = rng.choice([runs[3], unknown_run, *rng.sample(runs, 6)])
        rows.append(
            {
                "response_id": response_id,
                "run_id": run["run_id"],
                "received_at": run["started_at"] + rng.choice(delays),
                "diagnosis": text,
                "reviewed_cause": rng.choice([None, "missing_values", "duplicates"]),
            }
        )
    return rows + rows[::7]


def make_incident_writes(rng: Random) -> list[dict]:
    values_by_column = {
        "outcome": ["SUCCESS", "SUCCESS", "FAILED", "ALERTED", "success"],
        "dataset_id": [None, 1, 1, 1, 2, 3, 4],
        "root_cause": [
            None,
            " ",
            "unknown",
            "Blank  totals",
            " blank totals",
            "SIGN flipped",
        ],
        "severity": [None, "low", "critical", "Critical"],
        "action_taken": [None, "AUTO_FIX", "AUTO_FIX", "AUTO_FIX", "ROLLBACK"],
        "fix_type": [None, "fill_nulls", "fill_nulls", "remove_negatives"],
        "confidence_score": [None, NAN, 0.0, 0.55, 0.8, 0.95, 1.0, 85.0],
    }
    keys = [
        (f"exec-{rng.randrange(90)}", _random_timestamp(rng, 40)) for _ in range(220)
    ]
    rows = [
        {"write_id": write_id, "incident_id": incident_id, "incident_at": incident_at}
        | {name: rng.choice(values) for name, values in values_by_column.items()}
        for write_id, (incident_id, incident_at) in enumerate(keys + keys[::6])
    ]
    return rows + rows[::9]


def make_metric_history(rng: Random) -> list[dict]:
    series = {
        (1, "mean"): [rng.gauss(100 + 50 * (index // 40), 2) for index in range(160)],
        (1, "Mean"): [0.1] * 9 + [0.2] + [0.1] * 3 + [0.3] * 5,
        (2, "mean"): [
            rng.choice([None, NAN, INF, 1.0, 1.0, 2.0, 90.0]) for _ in range(40)
        ],
        (3, "row_count"): [1.0, 3.0, 1.0, 3.0, 5.0],
        (4, "stddev"): [7.0],
    }
    points = [
        {
            "dataset_id": dataset_id,
            "metric": metric,
            "measured_at": datetime(2025, 5, 20) + timedelta(hours=6 * index),
            "metric_value": value,
        }
        for (dataset_id, metric), values in series.items()
        for index, value in enumerate(values)
    ]
    corrections = [
        p | {"metric_value": rng.choice([None, NAN, 101.0])} for p in points[3::17]
    ]
    rows = [
        point | {"point_id": index} for index, point in enumerate(points + corrections)
    ]
    return rows + rows[::11]


def make_delivery_files() -> list[dict]:
    schemas = [
        [("id", "bigint"), ("total", "double")],
        [("Total", "double"), ("ID", "bigint"), ("id", "bigint")],
        [("id", "int"), ("RÉGION", "string"), (None, "int"), ("untyped", None)],
        None,
        [],
        [("id", "string"), ("a.b", "date"), ("", "date")],
        None,
    ]
    return [
        {"file_id": file_id, "batch_id": file_id * 2 // 3, "file_columns": columns}
        for file_id, schema in zip(range(60), cycle(schemas))
        for columns in [
            schema and [{"column_name": n, "data_type": t} for n, t in schema]
        ]
    ]


def write_all_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all ten tables to ``output_dir``, with their rows in random order."""
    rng = Random(seed)
    runs = make_past_runs(rng)
    writes = make_incident_writes(rng)
    writes[1] |= {"incident_id": "run-0", "incident_at": runs[0]["started_at"]}
    table_data = [
        (tables.LANDED_ORDERS, landed_orders(rng)),
        (tables.ORDER_BATCHES, make_order_batches()),
        (tables.QUALITY_RULES, make_quality_rules()),
        (tables.FIX_REQUESTS, make_fix_requests()),
        (tables.BATCH_DIAGNOSES, make_batch_diagnoses()),
        (tables.PAST_RUNS, runs),
        (tables.RUN_DIAGNOSES, make_run_diagnoses(rng, runs)),
        (tables.INCIDENT_WRITES, writes),
        (tables.METRIC_HISTORY, make_metric_history(rng)),
        (tables.DELIVERY_FILES, make_delivery_files()),
    ]
    for table, rows in table_data:
        write_table(output_dir, table, rng.sample(rows, len(rows)))
