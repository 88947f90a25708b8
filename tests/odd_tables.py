"""A small wind farm dataset covering every edge case the input tables allow. All data, including corrupt text, is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from windrow.sources.forecast_columns import WEATHER_COLUMNS

FIRST_TEST_HOUR = datetime(2018, 12, 15)
MISSING_VALUES = (None, float("nan"), float("inf"), float("-inf"))

# Row counts before and after the train/test split. Some names deliberately need escaping in paths or CSV fields.
FARMS = {
    "WF1": (330, 60),
    "wf1": (60, 12),
    " WF 2 ": (45, 10),
    "": (30, 8),
    "007": (25, 5),
    'Öst/park=1,"b"\nc': (40, 9),
    "idle": (30, 6),
    "stuck": (30, 6),
    "unlisted": (22, 5),
    "single": (1, 0),
    "tiny": (4, 2),
    "newcomer": (0, 9),
    "retired": (24, 0),
}

MALFORMED_TIMES = (
    None,
    "",
    "31/02/2018 10:00",
    "01/12/2018 24:00",
    "01/12/2018 10:60",
    " 01/12/2018 10:00",
    "01/12/2018 10:00\n",
    "1/12/2018 10:00",
    "2018-12-01 10:00",
    '01/12/2018 10:00,"x"',
    "٠١/١٢/٢٠١٨ ١٠:٠٠",
)

HEADER = "ID,Time,U,V,T,CLCT"
RAW_FILES = {
    "drop1/WF1/X_train.csv": [
        f"\ufeff{HEADER}\r",
        "1,01/05/2018 01:00,1.5,-2,2.8e2,NaN\r",
        "",
        "2,01/05/2018 02:00,,,,",
        HEADER,
        "3,01/05/2018 03:00,1,2,3",
        "x4,01/05/2018 04:00,1,2,3,4",
        "5,31/04/2018 05:00,1,2,3,oops",
        "6,01/05/2018 06:00,1,2,1e999,4",
    ],
    "drop1/WF1/y_train.csv": [
        "\ufeff0.5",
        "1.5\r",
        "\r",
        " 2.5",
        "3.5",
        "NaN",
        "-0.25",
    ],
    "drop1/WF 2+é/X_test.csv": [
        HEADER,
        "7,01/05/2018 01:00,1,2,3,4",
        "7,01/05/2018 01:00,1,2,3,4",
    ],
    "drop1/WF 2+é/y_test.csv": ["9"],
    "drop1/WF1/old/X_train.csv": ["\r", ""],
    "drop1/WF1/old/older/X_train.csv": ["8,01/05/2018 01:00,1,2,3,4"],
    "drop1/WF1/X_TRAIN.CSV": ["9,01/05/2018 01:00,1,2,3,4"],
    "drop1/readme.csv": ["top"],
}


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all input tables to `output_dir` as Parquet files."""
    rng = np.random.default_rng(5)
    history = _generate_hourly_rows(rng, 10_000)
    future = _generate_hourly_rows(rng, 20_000, shift=timedelta(days=100))
    tables = {
        "farm_hours": _inject_missing_values(
            rng,
            _generate_hourly_rows(rng, -40),
            ["u", "v", "t", "clct", "production"],
            0.015,
        ),
        "nwp_train": _generate_raw_weather(rng, history),
        "nwp_test": _generate_raw_weather(rng, future[::2]),
        "metered_output": _generate_meter_readings(rng, history),
        "farm_settings": _generate_settings(),
        "stored_forecasts": _generate_forecasts(rng, history),
        "model_runs": _generate_runs(rng),
        "cv_scores": _generate_fold_scores(rng),
        "csv_lines": _generate_raw_lines(),
        "embeddings": _generate_embeddings(rng),
    }
    type_overrides = dict.fromkeys(
        ["k_best", "candidate", "fold", "label"], pa.int32()
    ) | {"embedding": pa.list_(pa.float32())}
    for name, rows in tables.items():
        table = pa.Table.from_pylist([rows[i] for i in rng.permutation(len(rows))])
        schema = pa.schema(
            [
                (field.name, type_overrides.get(field.name, field.type))
                for field in table.schema
            ]
        )
        pq.write_table(table.cast(schema), output_dir / f"{name}.parquet")


def _random_choice(rng, options):
    return options[rng.integers(len(options))]


def _inject_missing_values(
    rng, rows: list[dict], columns, missing_rate: float
) -> list[dict]:
    return [
        row
        | {
            name: _random_choice(rng, MISSING_VALUES)
            for name in columns
            if rng.random() < missing_rate
        }
        for row in rows
    ]


def _generate_hourly_rows(
    rng, first_id: int, shift: timedelta = timedelta()
) -> list[dict]:
    """Generate irregular time series spanning the end of DST, with duplicate timestamps, zero or constant wind and faulty meters."""
    rows = []
    for wf, (n_before, n_after) in FARMS.items():
        minute_offsets = [
            *rng.integers(-80_000, -60, n_before),
            *rng.integers(0, 46_000, n_after),
        ]
        for i, minute_offset in enumerate(sorted(minute_offsets)):
            u, v = np.round(rng.normal(0, 6, 2), 3).tolist()
            u, v = {0: (0.0, 0.0), 1: (3.0, -4.0), 2: (-0.0, -2.5)}.get(i % 17, (u, v))
            production = round(
                float(
                    np.clip((np.hypot(u, v) - 3) * 1.1 + rng.normal(0, 0.4), -0.03, 10)
                ),
                2,
            )
            production = {"idle": 0.0, "stuck": 4.1}.get(
                wf, {5: 0.0, 6: 10.0}.get(i % 41, production)
            )
            valid_time = FIRST_TEST_HOUR + timedelta(minutes=int(minute_offset)) + shift
            valid_time = rows[-1]["valid_time"] if i % 11 in (4, 5) else valid_time
            t = (
                0.0
                if i % 97 == 30
                else round(
                    278 + 6 * np.sin(minute_offset / 2000) + rng.normal(0, 0.2), 2
                )
            )
            clct = _random_choice(
                rng, [0.0, 100.0, -0.4, round(rng.uniform(0, 100), 1)]
            )
            values = {
                "valid_time": valid_time,
                "u": u,
                "v": v,
                "t": t,
                "clct": clct,
                "production": production,
            }
            rows.append({"id": first_id + len(rows), "wf": wf, **values})
    return rows


def _generate_raw_weather(rng, hourly_rows: list[dict]) -> list[dict]:
    """Generate raw NWP rows. Models 2 and 3 report only every third row, and model 2 has an outage exceeding the gap-fill limit."""
    rows = []
    for i, hour in enumerate(hourly_rows):
        time_text = (
            MALFORMED_TIMES[i // 23 % len(MALFORMED_TIMES)]
            if i % 23 == 7
            else f"{hour['valid_time']:%d/%m/%Y %H:%M}"
        )
        row = {"id": hour["id"], "wf": hour["wf"], "time_text": time_text}
        for name in WEATHER_COLUMNS:
            is_missing = (
                (name[3] in "23" and i % 3)
                or (name[3] == "2" and 40 < i < 275)
                or rng.random() < 0.3
            )
            row[name] = (
                _random_choice(rng, MISSING_VALUES)
                if is_missing
                else round(hour[name[12:]] + rng.normal(0, 0.3), 2)
            )
        rows.append(row)
    return rows


def _generate_meter_readings(rng, hourly_rows: list[dict]) -> list[dict]:
    rows = [
        {"id": hour["id"], "production": hour["production"]}
        for hour in hourly_rows
        if rng.random() < 0.97
    ]
    rows = _inject_missing_values(
        rng, [*rows, {"id": 5, "production": 1.0}], ["production"], 0.02
    )
    return rows + rows[::9] + rows[:1] * 50


def _generate_settings() -> list[dict]:
    farms = [wf for wf in [*FARMS, "planned"] if wf != "unlisted"]
    return [
        {
            "wf": wf,
            "top_frac_max": 0.97,
            "sparse_bin_width": (0.1, 0.975, 2.0)[i % 3],
            "frac_std": (0.3, 0.9)[i % 2],
            "threshold_type": ("scalar", "std", "std")[i % 3],
            "bottom_max": 5.0,
            "alg": ("SVM", "KNN", "MARS", "RF")[i % 4],
            "k_best": 2 + i % 5,
        }
        for i, wf in enumerate(farms)
    ]


def _generate_forecasts(rng, hourly_rows: list[dict]) -> list[dict]:
    """Generate overlapping batches that span farms, some written in the same second and some over several seconds."""
    rows = []
    for batch_id in range(-3, 30):
        start = rng.integers(len(hourly_rows))
        alg = _random_choice(rng, ["KNN", "knn", "RF", ""])
        batch_time = datetime(2019, 2, 1) + timedelta(seconds=int(rng.integers(4)))
        for i, hour in enumerate(
            hourly_rows[start : start + _random_choice(rng, [1, 2, 40, 90])]
        ):
            prediction = round(hour["production"] + rng.normal(0, 1), 1)
            written_at = batch_time + timedelta(seconds=i % 2 * (batch_id % 3))
            rows.append(
                {"batch_id": batch_id, "wf": hour["wf"], "alg": alg, "id": hour["id"]}
                | {"prediction": prediction, "written_at": written_at}
            )
    rows = _inject_missing_values(rng, rows, ["prediction"], 0.05)
    return rows + rows[::7] + rows[:1] * 60


def _generate_runs(rng) -> list[dict]:
    hyperparams = [
        ("n_neighbors", "7"),
        ("n_neighbors", "many"),
        ("max_depth", "-1"),
        ("C", "5"),
        ("kernel", None),
    ]
    hyperparams += [
        (None, "3"),
        ("metric", "Manhattan"),
        ("penalty", "nan"),
        ("a;b", "c=d"),
        ("max_degree", "2.0"),
    ]
    scores = [30.0, 30.0, 31.5, 28.25, 40.0, *MISSING_VALUES]
    rows = [
        {
            "run_id": run_id,
            "wf": _random_choice(rng, list(FARMS)[:6]),
            "alg": _random_choice(rng, ["KNN", "MARS", "RF", "SVM", "ANN"]),
            "split_date": _random_choice(
                rng, [datetime(2018, 12, 14, 23), datetime(2019, 1, 8, 23)]
            ),
            "feature_set": _random_choice(rng, ["basic", "cyclic"]),
            "started_at": datetime(2019, 2, 1)
            + timedelta(days=14 * int(rng.integers(4))),
            "run_status": _random_choice(
                rng, ["FINISHED"] * 4 + ["finished", "FAILED"]
            ),
            "k_best": _random_choice(rng, [1, 2, 2, None]),
            "selected_features": _random_choice(
                rng,
                [None, [], [None], ["t", "t"], [None, "wspeed", "T"], ["wspeed", "t "]],
            ),
            "params": _random_choice(
                rng,
                [
                    None,
                    [],
                    *[
                        [
                            dict(
                                zip(
                                    ("param", "setting"),
                                    _random_choice(rng, hyperparams),
                                )
                            )
                            for _ in range(6)
                        ]
                    ]
                    * 3,
                ],
            ),
            "scores": (
                {
                    name: _random_choice(rng, scores)
                    for name in ("rmse", "mae", "r2", "cape")
                }
                if run_id % 13
                else None
            ),
            "error_text": _random_choice(rng, [None, "made-up failure"]),
        }
        for run_id in range(1, 400)
    ]
    return rows + rows[::5]


def _generate_fold_scores(rng) -> list[dict]:
    rows = [
        {"search_id": search_id, "wf": "WF1", "alg": "KNN", "candidate": candidate}
        | {"candidate_params": f"n_neighbors={candidate};note={fold}", "fold": fold}
        | {
            name: _random_choice(rng, [0.1, 0.2, -0.3])
            for name in ("rmse", "mae", "r2", "cape", "fit_seconds")
        }
        for search_id, n_candidates in enumerate([1, 2, 60, 5, 1])
        for candidate in range(n_candidates)
        for fold in range(3 if (search_id, candidate) == (3, 4) else 6)
    ]
    rows = _inject_missing_values(rng, rows, ["rmse", "mae", "r2", "cape"], 0.05)
    return rows + rows[::4]


def _generate_raw_lines() -> list[dict]:
    lines = [
        (path, text) for path, file_lines in RAW_FILES.items() for text in file_lines
    ]
    return [
        {"line_id": 3 * i, "file_path": path, "line_text": text}
        for i, (path, text) in enumerate(lines)
    ]


def _generate_embeddings(rng) -> list[dict]:
    vectors = np.tile(rng.normal(0, 0.1, (3, 64)), (30, 1)) + rng.normal(
        0, 0.3, (90, 64)
    )
    rows = [
        {"vec_id": i - 7, "embedding": vectors[i].tolist(), "label": (4, -1, 9)[i % 3]}
        for i in range(90)
    ]
    invalid_vectors = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 63 + [None],
        [0.5] * 63 + [float("nan")],
    ]
    rows += [
        {"vec_id": 100 + 5 * i + i % 2, "embedding": vector, "label": 2}
        for i, vector in enumerate(invalid_vectors)
    ]
    return rows + [
        {"vec_id": vec_id, "embedding": [0.1] * 64, "label": label}
        for vec_id, label in [(200, None), (205, 77)]
    ]
