"""A small dataset of edge cases and malformed records. All of it, including the corrupt text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from cyclewatch.indicators import STANDARD_INDICATORS
from tests.building import STORED_AT, month, write_inputs

EDGE_CASE_TITLES = [
    None,
    "",
    ' padded, "quoted"\r\nover two lines \\ ',
    "Zürich 😀",
    "￮",
    "x" * 256,
]
BAD_VALUES = [
    None,
    "",
    ".",
    "NaN",
    "inf",
    "1,234.5",
    "7d",
    " 4.5 ",
    "+.5",
    "45E-1",
    "2.00005",
]
BAD_DATES = [None, "", "2021-02-30", "2021-2-3", "unknown"]
EDGE_CASE_SERIES = {
    "one row": [7],
    "all null": [None, None],
    "constant": [5] * 40,
    "zeros": [2, 0, 0, -1, -2, 1] * 5,
    "twelve": list(range(1, 13)),
    "overflow": [0.0001, 1000, 1001],
    "mended": [0.0001, 1000, 1001],
    "extremes": ["99999999999.9999", "-99999999999.9999"] * 20,
    "é" * 51: [1, 2, 3],
}


def _generate_dates(frequency: str) -> list[date]:
    if frequency in "DW":
        return [
            date(2023, 10, 7) + timedelta(days=n * (7 if frequency == "W" else 1))
            for n in range(90)
        ]
    return [month(n, 2018) for n in range(0, 90, {"M": 1, "Q": 3, "A": 12}[frequency])]


def _generate_stored_rows(rng: random.Random) -> tuple[list, list, list]:
    catalog, metadata, observations = [], [], []
    for economy_id in (1, 2, 3):
        codes = [
            code
            for code, _, _ in STANDARD_INDICATORS
            if (economy_id, code) != (3, "UNRATE")
        ]
        for index, code in enumerate([*codes, "T10Y2Y", "CPIAUCSL", "unrate", None]):
            series_id = f"{code}.{economy_id}.{index}"
            frequency = {
                "GDP": "Q",
                "ICSA": "W",
                "T10Y2Y": "DM"[index % 2],
                None: "A",
            }.get(code, "M")
            title = rng.choice(EDGE_CASE_TITLES) if rng.random() < 0.3 else "Plain"
            category = rng.choice([None, "", "Work", "work"])
            catalog.append((series_id, title, category, economy_id, code))
            if rng.random() < 0.9:
                declared_frequency = (
                    frequency
                    if rng.random() < 0.8
                    else rng.choice(["D", "W", "Q", "m", None])
                )
                adjustment = rng.choice(["SA", "NSA"])
                metadata.append(
                    (
                        series_id,
                        title or "",
                        declared_frequency,
                        None,
                        adjustment,
                        category,
                        None,
                    )
                )
            for observation_date in _generate_dates(frequency):
                value = (
                    rng.randrange(-4, 12) / 4
                    if code == "T10Y2Y"
                    else rng.randrange(28, 52) / 8
                )
                if rng.random() < 0.97:
                    observations.append(
                        (
                            series_id,
                            observation_date,
                            value if rng.random() < 0.99 else None,
                            STORED_AT,
                        )
                    )
    for series_id, values in EDGE_CASE_SERIES.items():
        catalog.append(
            (series_id, "Special", None, 4, "GDP" if series_id == "zeros" else None)
        )
        metadata.append((series_id, "Special", "Q", "", "NSA", None, STORED_AT))
        observations += [
            (series_id, month(3 * n, 2015), value, None)
            for n, value in enumerate(values)
        ]
    catalog += [
        ("never seen", "New", None, 5, "UNRATE"),
        ("not stored yet", "New", None, 5, "T10Y2Y"),
    ]
    observations += [
        ("uncatalogued", month(n + 1) - timedelta(days=1), n, STORED_AT)
        for n in range(30)
    ]
    return catalog, metadata, observations


def _generate_fetched_rows(
    rng: random.Random, series_ids: list[str]
) -> tuple[list, list, list]:
    # The last two timestamps fall in New York's daylight saving overlap and gap, respectively.
    timestamps = [
        datetime(2025, 9, 30, 23, 59, 59, 999999),
        datetime(2025, 10, 1),
        datetime(2025, 11, 2, 9, 0, 0, 1),
        datetime(2025, 11, 2, 1, 30, 0, 500000),
        datetime(2026, 3, 8, 2, 30),
    ]
    feed, fetch_log, series_info = [], [], []
    for fetch_id, series_id in enumerate(series_ids * 3, start=-5):
        fetched_at = rng.choice(timestamps)
        row_count = rng.randrange(8)
        for _ in range(row_count):
            raw_date = rng.choice(
                [month(rng.randrange(86, 94), 2018).isoformat()] * 15 + [" 1999-12-31 "]
            )
            raw_value = (
                rng.choice(BAD_VALUES)
                if rng.random() < 0.3
                else str(rng.randrange(-1, 5))
            )
            raw_series_id = (
                series_id
                if rng.random() < 0.97
                else rng.choice([None, f" {series_id}"])
            )
            raw_date = raw_date if rng.random() < 0.99 else rng.choice(BAD_DATES)
            raw_value = (
                raw_value if rng.random() < 0.98 else rng.choice(["1e11", "0.0001"])
            )
            feed.append(
                (
                    len(feed) - 70,
                    raw_series_id,
                    raw_date,
                    raw_value,
                    fetch_id,
                    fetched_at,
                )
            )
        if rng.random() < 0.9:
            status = rng.choice([200] * 6 + [503, None])
            reported_count = rng.choice([row_count, row_count, 5, None])
            fetch_log.append(
                (
                    fetch_id,
                    series_id,
                    fetched_at,
                    date(2000, 1, 1),
                    status,
                    reported_count,
                )
            )
        units = rng.choice(["Percent"] * 9 + ["", None, "u" * 101])
        series_info.append(
            (
                fetch_id,
                series_id,
                rng.choice(["M", "M", None, ""]),
                units,
                "SA",
                None,
                fetched_at,
            )
        )
    feed.append((len(feed), "mended", "2015-01-01", "999", 10**12, timestamps[0]))
    return tuple(
        rows + rng.sample(rows, len(rows) // 10)
        for rows in (feed, fetch_log, series_info)
    )


def write_edge_case_inputs(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    catalog, metadata, observations = _generate_stored_rows(rng)
    fetched_series_ids = [
        row[0] for row in catalog if row[0] not in ("never seen", "mended")
    ]
    feed, fetch_log, series_info = _generate_fetched_rows(
        rng, [*fetched_series_ids, "uncatalogued"]
    )
    body = json.dumps(
        {
            "observations": [
                {"date": "2020-01-01", "value": v} for v in [*BAD_VALUES, 1.5]
            ]
        }
    )
    bodies = [
        body,
        body[:-9],
        None,
        "<html></html>",
        '{"observations": []}',
        '{"observations": [1]}',
    ]
    responses = [(n, "A", STORED_AT, 200, text) for n, text in enumerate(bodies)]
    label_values = [0, 0, 0, 1, None]
    return write_inputs(
        folder,
        economies=[
            (1, "A", 1, 100),
            (2, "A", 1, 0),
            (3, "C", None, 5),
            (9, "No series", 1, None),
        ],
        series_catalog=catalog,
        series_metadata=metadata,
        observations=rng.sample(observations, len(observations)),
        raw_observations=feed,
        series_info=series_info,
        fetch_log=fetch_log,
        source_responses=[*responses, responses[0], (9, "A", STORED_AT, None, body)],
        recession_labels=[
            (e, month(n, 2018), rng.choice(label_values))
            for e in (1, 3)
            for n in range(90)
        ],
        label_rules=[
            (3, None, "z_score", 1, None, 1, "it's high"),
            (2, "UNRATE", "value", 4, 5, 1, "middling"),
            (1, None, "yoy_change", None, None, 2, "has a year"),
            (4, None, "Value", None, None, 0, "unknown metric"),
            (5, None, "value", 5, 5, 0, "empty range"),
        ],
    )
