"""Synthetic test data covering all source tables for a small town.

District 10001 is large, 10002 is adjacent to it, and 10003 has two cells and very little data.
Every table has nulls, duplicate rows and orphaned foreign keys, and labels follow a learnable rule.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import to_lon_lat
from wardgrid.sources import tables

ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
NEIGHBOURHOODS = (
    "10001001",
    "10001002",
    "10001003",
    "10002001",
    "10002002",
    "10003001",
)
STATION_AREAS = [
    ("10001001", "West", 1),
    ("10001002", "West", 2),
    ("10001002", "West", 2),
    ("10001002", "Église", 9),
    ("10001003", "Église", 3),
    ("10002001", "Église", 3),
    ("10002001", "Idle", None),
    ("10002002", "Unlisted", 2),
    ("10003001", "Hamlet", 4),
    ("99999001", "Nowhere", 1),
]


def write_town_dataset(output_dir: Path) -> Path:
    rng = random.Random(7)
    cells = _generate_cells(rng)
    rows_by_table = {
        tables.GRID_CELLS: cells,
        tables.POLICE_REPORTS: _generate_reports(rng, cells),
        tables.WEATHER_FORECASTS: _generate_forecasts(rng),
        tables.WEATHER_BACKUP: _generate_historical_weather(rng),
        tables.FLOATING_POP: _generate_population(rng, cells, 5_000, range(24)),
        tables.WOMEN_POP: _generate_population(rng, cells[:-2:4], 12_000, (8, 20)),
        tables.BUS_STOPS: _generate_stops(rng, cells),
        tables.LAND_LOTS: _generate_lots(rng),
        tables.STATION_AREAS: STATION_AREAS,
        tables.POLICE_STATIONS: [
            ("West", "10001", *cells[0][8:]),
            ("Église", "10001", *cells[120][8:]),
            ("Hamlet", None, None, cells[-1][9]),
        ],
        tables.SAFETY_MART: _generate_safety(rng, cells),
        tables.LABELLED_HOURS: _generate_labels(rng, cells),
    }
    for table, rows in rows_by_table.items():
        write_table(output_dir, table, rows)
    return output_dir


def write_table(output_dir: Path, table: tables.Table, rows: list[tuple]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(table.columns, row)) for row in rows], schema
    )
    pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")


def _maybe_corrupt(rng: random.Random, value: object, *replacements: object) -> object:
    return rng.choice(replacements) if rng.random() < 0.06 else value


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 20)


def _random_date(
    rng: random.Random, year: int, month: int = 4, day: int = 29, num_days: int = 65
) -> date:
    return date(year, month, day) + timedelta(rng.randrange(num_days))


def _generate_cells(rng: random.Random) -> list[tuple]:
    positions = [
        (row, column, NEIGHBOURHOODS[row // 9])
        for row in range(45)
        for column in range(5)
    ]
    positions = [position for position in positions if rng.random() < 0.85]
    cells = []
    for row_offset, column_offset, neighbourhood in [
        *positions,
        (80, 0, "10003001"),
        (80, 1, "10003001"),
    ]:
        row, column = 240 + row_offset, 254 + column_offset
        x = 826208.991787 + 50 * row + 25
        y = 1775954.14739 + 50 * column + 25
        lon, lat = to_lon_lat(x, y)
        camera_count = (
            0
            if row_offset == 80
            else _maybe_corrupt(rng, 7 * (row_offset % 15 == 0), None, 1, 3, 6)
        )
        identifiers = f"G{row:05}{column:05}", f"{row},{column}", neighbourhood
        cells.append((*identifiers, row, column, camera_count, x, y, lat, lon))
    return cells


def _generate_reports(rng: random.Random, cells: list[tuple]) -> list[tuple]:
    """Generate police reports with deliberately corrupted days, hours, locations and codes."""
    rows = []
    for i in range(900):
        _, location, neighbourhood = (cells[60] if i % 3 == 0 else rng.choice(cells))[
            :3
        ]
        year = rng.choice((2021, 2022, 2023))
        day = (
            _random_date(rng, 2023, 6, 29, 4) if i % 3 == 0 else _random_date(rng, year)
        )
        hour = rng.randrange(24)
        delay = timedelta(_maybe_corrupt(rng, 0, 2, 400))
        arrival_time = datetime(day.year, day.month, day.day, hour) + delay
        report = (
            i << 20,
            _maybe_corrupt(
                rng, f"{day:%Y%m%d}", None, "", "20230631", f"{day}", f"{day:%Y%m%d}\n"
            ),
            _maybe_corrupt(
                rng, f"{hour:02}", None, "", str(hour), "24", "1430", " 7", "٠٧"
            ),
            _maybe_corrupt(rng, location, None, "", "1,1", f" {location}"),
            _maybe_corrupt(rng, neighbourhood, None, "10002001"),
            _maybe_corrupt(rng, neighbourhood[:5], None, "", "10002"),
            _maybe_corrupt(rng, f"C{rng.randrange(5)}", None, "", "c0", "C1 "),
            _maybe_corrupt(
                rng, rng.choice(("fist fight", "noise")), None, "Fist fight", 'a,"b"\nç'
            ),
            rng.choice(("order", "violence", None)),
        )
        rows.append((*report, arrival_time))
        if i % 20 == 0:
            correction = (*report[:6], rng.choice(("C0", None)), *report[7:])
            rows.append((*correction, arrival_time + timedelta(rng.choice((0, 400)))))
    return _add_duplicates(rng, rows)


def _generate_forecasts(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(2_500):
        day = _random_date(rng, 2023)
        forecast_time = f"{day:%Y%m%d}", f"{rng.choice((0, 14, 23)):02}00"
        category = _maybe_corrupt(rng, rng.choice(("T1H", "REH")), "t1h", "WSD")
        neighbourhood = _maybe_corrupt(
            rng, rng.choice(NEIGHBOURHOODS[:4]), None, "99999001"
        )
        value = _maybe_corrupt(rng, float(rng.randrange(-9, 40)), None)
        issued_at = f"{day - timedelta(rng.randrange(2)):%Y%m%d}", rng.choice(
            ("0030", "2330")
        )
        rows.append((*forecast_time, category, neighbourhood, value, *issued_at))
    return _add_duplicates(rng, rows)


def _generate_historical_weather(rng: random.Random) -> list[tuple]:
    rows = [
        ("20200229", "14", "10001001", 50.0, 1.0),
        ("20200228", "14", "10001001", None, None),
    ]
    for _ in range(700):
        day_hour = f"{_random_date(rng, rng.choice((2021, 2022))):%Y%m%d}", rng.choice(
            ("05", "14")
        )
        values = (_maybe_corrupt(rng, rng.randrange(900) / 10, None) for _ in range(2))
        rows.append(
            (
                *day_hour,
                _maybe_corrupt(rng, rng.choice(NEIGHBOURHOODS[1:5]), None),
                *values,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_population(
    rng: random.Random, cells: list[tuple], num_rows: int, hours
) -> list[tuple]:
    """Generate skewed counts: one cell has a third of the rows. Only district 10001 has run-year data."""
    rows = []
    for i in range(num_rows):
        grid_id, _, neighbourhood, row = (
            cells[9] if i % 3 == 0 else rng.choice(cells)
        )[:4]
        district = _maybe_corrupt(rng, neighbourhood[:5], None, "", "10002")
        day = _random_date(
            rng, rng.choice((2022, 2023) if district == "10001" else (2021, 2022))
        )
        hour = rng.choice(hours)
        population = _maybe_corrupt(
            rng, round(3 * (row % 7) + hour + rng.random(), 2), None, None, 0.0
        )
        raw_grid_id = _maybe_corrupt(rng, grid_id, None, "retired")
        rows.append((f"{day:%Y%m%d}", f"{hour:02}", raw_grid_id, district, population))
    return _add_duplicates(rng, rows)


def _generate_stops(rng: random.Random, cells: list[tuple]) -> list[tuple]:
    lat, lon = cells[0][8:]
    edge_cases = [
        ("centre", lon, lat),
        ("swapped", lat, lon),
        ("zero", 0.0, 0.0),
        (None, lon, lat),
    ]
    nearby_stops = [
        (f"S{n}", lon + rng.uniform(0, 0.015), lat + rng.gauss(0, 0.003))
        for n in range(40)
    ]
    return _add_duplicates(rng, [*edge_cases, ("nowhere", None, lat), *nearby_stops])


def _generate_lots(rng: random.Random) -> list[tuple]:
    codes = ("11", "15", "21", "33", "41", " 11", "021", "", None)
    rows = [("10002002", "10002", "71")]
    for _ in range(300):
        neighbourhood = rng.choice(NEIGHBOURHOODS[:4])
        area_codes = _maybe_corrupt(rng, neighbourhood, None), _maybe_corrupt(
            rng, neighbourhood[:5], None
        )
        rows.append((*area_codes, rng.choice(codes)))
    return rows


def _generate_safety(rng: random.Random, cells: list[tuple]) -> list[tuple]:
    rows = [("20230629", "00", "G9", "10009001", "10009", 50.0)]
    for grid_id, _, neighbourhood, *_ in cells:
        for day in ("20230630", "20230701"):
            for hour in (0, 1, 7, 8, 14, 15, 20, 23):
                for _ in range(_maybe_corrupt(rng, 1, 0, 2)):
                    safety_index = rng.choice((60.0, 90.0, rng.randrange(10_000) / 100))
                    area_codes = neighbourhood, neighbourhood[:5]
                    rows.append((day, f"{hour:02}", grid_id, *area_codes, safety_index))
    return rows


def _generate_labels(rng: random.Random, cells: list[tuple]) -> list[tuple]:
    labelled_cells = [cell for cell in cells[:-2:2] if cell[2] != "10001003"]
    rows = []
    for i in range(5_000):
        cell = (
            cells[-1]
            if i < 9
            else cells[0] if i % 3 == 0 else rng.choice(labelled_cells)
        )
        day = _random_date(rng, 2023, 3, 1, 61)
        hour = rng.randrange(0, 24, 3)
        hazard = (cell[3] % 5) * rng.choice((5.0, 7.0)) * (hour > 11)
        weak = round(2 * (cell[3] % 9) + hour / 2 + rng.random(), 2)
        weather = [_maybe_corrupt(rng, float(rng.randrange(4)), None) for _ in range(2)]
        if cell[3] % 11 == 0:
            weather[cell[4] % 2] = None
        key = f"{day:%Y%m%d}", hour, cell[0], cell[2]
        rows.append((*key, hazard, *weather, day.weekday(), weak))
    return _add_duplicates(rng, rows)
