"""Small test tables covering edge cases. All rows, including the malformed text, are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from classmill.functions.csv_fields import MISSING_TOKENS
from classmill.sources.tables import SCHEMAS

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
CLASS_CENTRES = {
    -1: (4.0, 3.0, 1.5, 0.4),
    2: (5.5, 2.5, 3.5, 1.2),
    10: (6.5, 3.0, 5.0, 1.9),
}
SERVICES = {
    "main": 9,
    "old": 7,
    "tied": 3,
    "pair": 5,
    "unset": None,
    "gone": 99,
    "idle": 7,
}
FEATURES_HEADER = (
    "sepal length (cm),sepal width (cm), petal length (cm) ,petal width (cm)"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}

BODIES_BY_ERROR = {
    None: [
        '{"instances":[]}',
        ' {\n\t"instances" : [ [ 4 , 3E0 , 15e-1 , -0.0 ] ] }\r\n',
        '{"note":"NaN, ]} \\"instances\\":[[1]] ✓","instances":[[6,3,5,2],[6,3,5,2]],"more":{"instances":7}}',
        '{"corrupt":"no","parts":1,"instances":[[1e6,-1e6,123456789012345678901234567890,1e-400]]}',
    ],
    "unreadable": [
        None,
        "",
        " ",
        "null",
        "42",
        '"text"',
        "<html>",
        "[[1,2,3,4]]",
        '[{"instances":[[1,2,3,4]]}]',
        "{}",
        '{"instances":null}',
        '{"Instances":[[1,2,3,4]]}',
        '{"instances":[1,2,3,4]}',
        '{"instances":{"a":[1]}}',
        '{"instances":"[[1,2,3,4]]"}',
        '{"instances":""}',
        '{"instances":[""]}',
        '{"instances":[[1,2,3,4],null]}',
        '{"instances":[[1,2,3,"4"]]}',
        '{"instances":[[1,2,3,""]]}',
        '{"instances":[[1,2,3,"NaN"]]}',
        '{"instances":[[1,2,3,NaN]]}',
        '{"instances":[[1,2,3,Infinity]]}',
        '{"instances":[[1,2,null,1e999]]}',
        '{"instances":[[1,2,3,true]]}',
        '{"instances":[[1,2,3,[4]]]}',
        '{"instances":[[1,2,3,{}]]}',
        '{"instances":[[1,2,3],[1,2,3,"x"]]}',
        '{"instances":[[1,2,3,04]]}',
        '{"instances":[[1,2,3,+4]]}',
        '{"instances":[[1,2,3,.4]]}',
        '{"instances":[[1,2,3,4.]]}',
        '{"instances":[[1,2,3,4],]}',
        '{"instances":[[1,2,3,4]],}',
        "{'instances':[[1,2,3,4]]}",
        "{instances:[[1,2,3,4]]}",
        '{"instances":[[1,2,3,4]]',
        '{"instances":[[1,2,3,4]',
        '{"instances":[[1,2,3,4]]} junk',
        '{"instances":[[1,2,3,4]]}}',
        '{"instances":[[1,2,3,4]]}]}',
        '{"instances":[[1,2,3,4]]},{"instances":[[1]]}',
        '{"instances":[[1,2,3,4]]},{"instances":[[1]]}]}',
        '{"instances":[[1,2,3,4]]}{"instances":[]}',
        '{"instances":[[1,2,3,4]],"other":NaN}',
        '{"instances":[[1,2,3,4]] /* note */}',
        '{"instances":[[1,2,3,4]],"note":"two\nlines"}',
    ],
    "wrong_width": [
        '{"instances":[[]]}',
        '{"instances":[[1,2,3,4],[1,2,3,4,5]]}',
        '{"instances":[[null,2,3,4],[1]]}',
    ],
    "missing_value": [
        '{"instances":[[1,2,3,4],[1,null,3,4]]}',
        '{"instances":[[null,null,null,null]]}',
    ],
}


def write_tables(folder: Path, tables: dict[str, list[tuple]], n_files: int = 3) -> str:
    """Write each table as a directory of Parquet files; tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (field, _ARROW_TYPES[sql_type])
            for field, sql_type in map(str.split, ddl.split(", "))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(n_files):
            table = pa.Table.from_pylist(records[part::n_files], schema)
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    observations, identifications = _make_observations(rng)
    return {
        "specimens": _make_specimens(rng),
        "scans": _make_scans(rng),
        "scan_features": list(
            enumerate(
                ["a.b", 'say "x", `y`', " Größe (µm) ", "split", "prediction", "value"]
            )
        )[::-1],
        "observations": observations,
        "identifications": identifications,
        "label_pairs": _make_label_pairs(rng),
        "csv_lines": _make_csv_lines(rng),
        "scoring_requests": _make_requests(rng),
        "model_versions": model_versions(),
        "model_services": list(SERVICES.items()),
    }


def model_versions() -> list[tuple]:
    scaler = ([5.0, 2.8, 3.3, 1.1], [1.0, 0.5, 1.5, 0.7])
    weights = [[-1.0, 0.5, -2.0, -1.0], [0.1, -0.7, 0.2, 0.0], [0.9, 0.2, 1.8, 1.0]]
    latest_ts = START + timedelta(
        days=200, hours=23, minutes=59, seconds=59, microseconds=900_000
    )
    return [
        (
            7,
            "models/a",
            START + timedelta(days=50),
            [-1, 2, 10],
            *scaler,
            weights[::-1],
            [0.0, 0.0, 0.0],
        ),
        (8, "models/a", latest_ts, [-1, 2, 10], *scaler, weights, [0.0, -3.0, 0.0]),
        (
            9,
            "models/a",
            latest_ts,
            [-1, 2, 10, 77],
            *scaler,
            [*weights, [0.0] * 4],
            [-0.5, 1.0, -0.5, -2.0],
        ),
        (
            4,
            "models/a",
            latest_ts - timedelta(microseconds=800_000),
            [-1, 2, 10],
            *scaler,
            weights,
            [0.0, 0.5, 0.0],
        ),
        (3, "deep/er/ties", START, [2, 10], *scaler, [[0.3] * 4] * 2, [1.0, 1.0]),
        (
            5,
            "two classes",
            START + timedelta(days=100),
            [2, 10],
            *scaler,
            [[0.0] * 4, weights[2]],
            [0.0, -2.0],
        ),
    ]


def _random_sample(rng: np.random.Generator) -> tuple[list[float], int]:
    label = int(rng.choice(list(CLASS_CENTRES), p=[0.5, 0.35, 0.15]))
    return [
        float(f"{value:.1f}") for value in rng.normal(CLASS_CENTRES[label], 0.6)
    ], label


def _random_timestamp(rng: np.random.Generator, days: int = 300) -> datetime:
    return START + timedelta(seconds=int(rng.integers(days * 86_400)))


def _make_specimens(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for _ in range(420):
        values, label = _random_sample(rng)
        rows.append(
            (
                rng.choice([1, 1, 1, 2, 3, None]),
                _random_timestamp(rng, 120),
                *values,
                label,
            )
        )
    month_end = datetime(2025, 2, 28, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    rows += [(1, month_end, 5.0, 3.0, 3.0, 1.0, 2)] * 200
    rows += [
        (4, START, 5.0, 3.0, 1.0, 0.2, -1),
        (5, None, 5.0, 3.0, 1.0, 0.1, -1),
        (5, None, 6.0, 3.0, 4.0, 0.1, 10),
        (6, START, 5.0, 3.0, 1.0, 0.2, 2),
        (6, START, 5.0, 3.0, 1.0, 0.2, 10),
        (1, START + timedelta(days=200), 55.0, -0.0, 0.0, -1.0, 500),
        (1, START, None, 3.0, 1.0, 0.2, 2),
        (1, START, 3.0, None, 1.0, 0.2, 2),
        (1, START, 5.0, nan, 1.0, 0.2, 2),
        (1, START, inf, 3.0, 1.0, 0.2, None),
        (None, None, None, None, None, None, None),
    ]
    ids = [-(2**63), 2**63 - 1, *range(-5, 7 * len(rows), 7)]
    return [(key, *row) for key, row in zip(ids, rows)]


def _make_scans(rng: np.random.Generator) -> list[tuple]:
    labels = [
        "a",
        "A",
        "a ",
        "",
        "NA",
        "é",
        "é",
        '#x, "y"\\',
        "two\nlines\r\n",
        "￮",
        "\U0001f33c",
    ]
    rows = []
    for i in range(220):
        class_id = i % len(labels)
        size = float(rng.normal(class_id, 1))
        readings = [
            size,
            size * 1e-5,
            0.1,
            1e6 + float(rng.normal(class_id % 3, 0.5)),
            float(class_id % 2),
            rng.random(),
        ]
        rows.append((readings, labels[class_id]))
    valid = [1.0, 1e-5, 0.1, 1e6, 0.0, 0.5]
    rows += [
        (None, "a"),
        ([], "a"),
        (valid[:5], "a"),
        ([*valid, 1.0], "unseen"),
        (valid, None),
    ]
    rows += [
        ([None, *valid[1:]], "a"),
        ([nan, inf, -inf, 5e-324, -0.0, 1.7976931348623157e308], " padded "),
    ]
    return [(2**40 + 3 * i, None, *row) for i, row in enumerate(rows)]


def _make_observations(rng: np.random.Generator) -> tuple[list[tuple], list[tuple]]:
    week = timedelta(weeks=1)
    microsecond = timedelta(microseconds=1)
    edge_values = [None, nan, inf, -inf, 0.0, -0.0, -3.0, 400.0]
    delays = [
        timedelta(0),
        -microsecond,
        week,
        week + microsecond,
        timedelta(hours=5),
        timedelta(days=90),
    ]
    observations, labels = [], []
    for key in range(160):
        (values, label), timestamp = _random_sample(rng), _random_timestamp(rng, 12)
        if key < 2 * len(edge_values):
            values[key % 4] = edge_values[key // 2]
        observations.append((key, rng.choice([1, 2, None]), timestamp, *values))
        if key % 10 != 9:
            labels.append(
                (
                    key,
                    timestamp + delays[key % len(delays)],
                    None if key % 23 == 22 else label,
                )
            )
    hot_key_ts = observations[50][2]
    labels += [
        (50, hot_key_ts + timedelta(hours=i % 40), [2, 10, None][i % 3])
        for i in range(90)
    ]
    labels += [
        (60, START + timedelta(days=250), None),
        (1_000, START, 2),
        (1_001, START, 2),
        (1_001, START, 10),
    ]
    identifications = [(5_000 - i, *row) for i, row in enumerate(labels)]
    return (
        observations + observations[:20] + observations[30:31] * 80,
        identifications + identifications[::7],
    )


def _make_label_pairs(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (1, int(rng.integers(-2, 12)), int(rng.integers(0, 14))) for _ in range(300)
    ]
    rows += [
        (2, 5, 5),
        (3, 2**62, -(2**62)),
        (4, None, None),
        (4, 1, None),
        (4, None, 1),
        (1, None, 99),
    ]
    rows += [(-5, actual, predicted) for actual in (0, 1) for predicted in (0, 1)]
    rows += [
        (6, actual, predicted)
        for actual in (0, 1)
        for predicted in (0, 1)
        for _ in range(2 + actual + predicted)
    ]
    return [
        (i, classifier, START, actual, predicted)
        for i, (classifier, actual, predicted) in enumerate(rows)
    ]


def _make_csv_lines(rng: np.random.Generator) -> list[tuple]:
    def generate_samples(count: int) -> tuple[list[str], list[str]]:
        samples = [_random_sample(rng) for _ in range(count)]
        return [",".join(map(str, values)) for values, _ in samples], [
            str(label) for _, label in samples
        ]

    edge_numbers = [
        "+2.4",
        ".8",
        "5.",
        "2.9e0",
        " 4 ",
        "inf",
        "-inf",
        "+inf",
        "Infinity",
        "5.2d",
        "0x10",
        "1_0",
        "٣",
    ]
    edge_numbers += ["4\t", "1e", ".", "-", "na", "1 2", *MISSING_TOKENS]
    edge_labels = [
        "2.0",
        "+2",
        "20e-1",
        "1e1",
        "-1.000",
        " 2 ",
        "1.5",
        "inf",
        "NA",
        "two",
        "1e30",
        "2,2",
    ]
    edge_features = [f"5.1,{number},3.3,1.1" for number in edge_numbers] + [
        "1,2,3",
        "1,2,3,4,5",
        ",,,",
    ]

    features, labels = generate_samples(120)
    labelled = [f"{values},{label}" for values, label in zip(features, labels)]
    labelled += [f"{line},2" for line in edge_features] + [
        f"5,3,3,1,{label}" for label in edge_labels
    ]
    labelled += ["", "   ", "5", "5,3,3,1", "5,3,3,1,2,", *["5,3,3,1,2"] * 5]
    extra_features, extra_labels = generate_samples(90)
    files = {
        (1, "labelled"): labelled,
        (2, "labelled"): [],
        (3, "labelled"): [
            "1,,9223372036854775807,9223372036854775808,-1",
            "+2,NA,-5,1",
            "x,x,x,x,x,x",
        ],
        (1, "features"): [
            "",
            *features,
            *edge_features,
            " ",
            *["5,3,3,1"] * len(edge_labels),
        ],
        (1, "labels"): [
            *labels[:50],
            "",
            "  ",
            "",
            *labels[50:],
            *["2"] * len(edge_features),
            *edge_labels,
        ],
        (4, "features"): extra_features,
        (4, "labels"): extra_labels[1:],
        (5, "features"): extra_features[:3],
        (6, "labels"): [""],
        (7, "features"): ["junk"],
        (7, "labels"): ["2"],
    }
    headers = {
        "labelled": f"{FEATURES_HEADER},target",
        "features": FEATURES_HEADER,
        "labels": "target",
    }
    return [
        (
            upload_id,
            file_type,
            1 + position**3 if file_type == "labels" else 1 + position,
            text,
        )
        for (upload_id, file_type), lines in files.items()
        for position, text in enumerate([headers[file_type], *lines])
    ]


def _make_requests(rng: np.random.Generator) -> list[tuple]:
    services = [
        "main",
        "main",
        "old",
        "tied",
        "pair",
        "unset",
        "gone",
        "Main",
        "main ",
        None,
    ]
    rows = [
        ("main", _random_timestamp(rng), body)
        for bodies in BODIES_BY_ERROR.values()
        for body in bodies
    ]
    for i in range(120):
        instances = [
            _random_sample(rng)[0] for _ in range(1_500 if i == 0 else 1 + i % 4)
        ]
        rows.append(
            (
                services[i % len(services)],
                _random_timestamp(rng),
                json.dumps({"instances": instances}),
            )
        )
    rows += [
        ("gone", START, "broken"),
        ("old", model_versions()[1][2], '{"instances":[[4,3,1.5,0.4]]}'),
    ]
    requests = [(2**35 + i, *row) for i, row in enumerate(rows)]
    return requests + requests[::5] + requests[-1:] * 90
