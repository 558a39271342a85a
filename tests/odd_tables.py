"""Small input tables covering edge cases. All data, including the malformed strings, is synthetic."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from seasonloom.sources.tables import SCHEMAS
from tests.spreadsheets import sheet_data_xml, workbook

EDGE_CASE_CELLS = [
    *(None, "", " ", ",", "NaN", "nan", "inf", "-Infinity", "1e999"),
    *("0", "-0", "-12", " 1,234 ", "+5.", ".5", "1.2E+3", "1,,2"),
    *(
        "12d",
        "1f",
        "0x1p3",
        "\t7",
        "7\n",
        "1 2",
        "1.2.3",
        "1/2",
        "-",
        "1_000",
        "٣",
        'see "log", line 2',
    ),
]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é-x",
    "é-x",
    '"q", z--w',
    "a-b-c-d",
    "line\nbreak-s-p",
    "😀-s-p",
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_table(output_dir: Path, name: str, rows: list[tuple]) -> None:
    fields = [field.split()[:2] for field in SCHEMAS[name].split(",")]
    row_type = pa.struct(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    pq.write_table(
        pa.Table.from_struct_array(pa.array(rows, row_type)),
        output_dir / f"{name}.parquet",
    )


def _date_range(start_date: str, end_date: str) -> list[dt.date]:
    start = dt.date.fromisoformat(start_date)
    end = dt.date.fromisoformat(end_date)
    return [start + dt.timedelta(days) for days in range((end - start).days + 1)]


def _synthetic_temperature(date: dt.date, hour: int) -> int:
    return round(45 + 20 * math.sin(date.toordinal() / 3) + 8 * math.sin(hour / 4))


def _make_load_history(rng: random.Random) -> list[tuple]:
    def make_cell(date: dt.date, hour: int) -> str | None:
        if rng.random() < 0.04:
            return rng.choice(EDGE_CASE_CELLS)
        return f"{5000 + 2 * (_synthetic_temperature(date, hour) - 60) ** 2 + 70 * hour + rng.randrange(200):,}"

    def make_rows(zone: int, dates: list[dt.date], cell_fn=make_cell) -> list[tuple]:
        return [
            (
                zone,
                date.year,
                date.month,
                date.day,
                *(cell_fn(date, hour) for hour in range(24)),
            )
            for date in dates
        ]

    winter_dates = _date_range("2007-11-20", "2008-04-07")
    rows = make_rows(1, [date for date in winter_dates if rng.random() > 0.05])
    rows += (
        make_rows(1, _date_range("2007-12-30", "2008-01-02") * 40)
        + make_rows(1, [dt.date(2008, 1, 31)]) * 30
    )
    rows += make_rows(
        2,
        _date_range("2004-04-02", "2004-05-01")
        + _date_range("2006-06-29", "2006-07-01"),
    )
    rows += make_rows(3, winter_dates[:60], lambda date, hour: "64")
    rows += make_rows(4, winter_dates[38:45], lambda date, hour: "n/a")
    rows += make_rows(
        5, _date_range("2008-02-01", "2008-02-03") + [dt.date(2008, 4, 1)]
    )
    rows += make_rows(
        6,
        _date_range("2007-12-31", "2008-01-02"),
        lambda date, hour: str(hour) if hour > 17 else None,
    )
    rows += make_rows(7, winter_dates[:50], lambda date, hour: "0")
    rows += make_rows(
        -8, [dt.date(2005, 3, 1)], lambda date, hour: "-3" if hour == 0 else ""
    )
    rows += make_rows(
        2**62,
        [
            dt.date(1999, 12, 31),
            dt.date(2000, 12, 30),
            dt.date(2007, 12, 31),
            dt.date(2008, 1, 1),
        ],
    )
    invalid_dates = [
        (2007, 2, 29),
        (2008, 13, 1),
        (2008, 1, 0),
        (0, 1, 1),
        (10000, 1, 1),
    ]
    invalid_dates += [(2**40, 1, 1), (2008, -1, 2**33)]
    return rows + [
        (zone, *date, *["1"] * 24) for zone in (1, 9) for date in invalid_dates
    ]


def _make_temperature_history(rng: random.Random) -> list[tuple]:
    def make_cell(station: int, date: dt.date, hour: int) -> int | None:
        if rng.random() < 0.05 or (date.day, hour) == (9, 5):
            return None
        return (
            50
            if station == 3
            else _synthetic_temperature(date, hour) + rng.randrange(3)
        )

    dates = [date for date in _date_range("2007-11-15", "2008-04-10") if date.day != 12]
    rows = [
        (
            station,
            date.year,
            date.month,
            date.day,
            *(make_cell(station, date, hour) for hour in range(24)),
        )
        for station in (1, 2, 3)
        for date in dates + dates[:9]
    ]
    return [*rows, (1, 2008, 2, 30, *[0] * 24)]


def _make_load_feed(rng: random.Random) -> list[tuple]:
    rows = []
    zone_specs = [
        (1, "2008-01-30", 400),
        (3, "2007-11-30", 60),
        (20, "2008-03-08", 90),
        (21, "2008-05-05", 3),
    ]
    for zone, start, count in zone_specs:
        for _ in range(count):
            ds = dt.datetime.fromisoformat(start) + dt.timedelta(
                hours=rng.randrange(60)
            )
            load = rng.choice([*EDGE_CASE_VALUES, *range(-2, 30)])
            rows.append(
                (zone, load, ds, ds + dt.timedelta(hours=rng.choice([1, 24, 25, 400])))
            )
    late_arrival = dt.datetime(2009, 1, 1)
    rows += [(22, 5.0, dt.datetime(2008, month, 1), late_arrival) for month in (2, 5)]
    rows += [
        (23, 1.0, dt.datetime(2008, 3, 9, hour), late_arrival) for hour in range(24)
    ]
    rows += [
        (zone, 7.0, dt.datetime(2008, 1, 15, 3, minute), late_arrival)
        for zone in (1, 3)
        for minute in (20, 30)
    ]
    return [*rows, (24, None, late_arrival, late_arrival)]


def _make_model_forecasts(rng: random.Random) -> list[tuple]:
    def make_values() -> list:
        return [rng.choice([*EDGE_CASE_VALUES, 0, 0, *range(-3, 12)]) for _ in range(7)]

    start = dt.datetime(2008, 1, 30)
    rows = [
        (
            rng.choice([1, 1, 2, 3]),
            start + dt.timedelta(hours=rng.randrange(70)),
            *make_values(),
        )
        for _ in range(300)
    ]
    return [*rows, (4, start, *[None] * 7), (5, start, *[0.0] * 7)]


def _make_economy_years(rng: random.Random) -> list[tuple]:
    def make_value() -> float | None:
        return (
            rng.choice([*EDGE_CASE_VALUES, 0])
            if rng.random() < 0.15
            else rng.uniform(1, 100)
        )

    date_formats = ["{}", " {} ", "{}-01", "{}-01-01", "{}-07-15"]
    invalid_dates = [
        None,
        "",
        "n/a",
        "FY1990",
        "1990-13",
        "1990-02-30",
        "1990-1",
        "90",
        "0000",
    ]
    invalid_dates += ["1990-01-01 00:00", "1990\n"]
    rows = [
        (
            series_id,
            rng.choice(date_formats).format(rng.randrange(1980, 2000)),
            make_value(),
            make_value(),
            make_value(),
        )
        for i, series_id in enumerate(EDGE_CASE_IDS)
        for _ in range(1 + 4 * i)
    ]
    rows += [
        ("undated", raw_date, make_value(), make_value(), make_value())
        for raw_date in invalid_dates
    ]
    rows += [("flat", str(year), 0.1, None, year) for year in range(1990, 1999)]
    return rows + [
        ("straight", str(year), year, 2.0, -year) for year in range(1990, 1999)
    ]


def _make_panel_rows(
    rng: random.Random, series_ids: list, period: int, first_year: int
) -> list[tuple]:
    def to_timestamp(index: int) -> dt.datetime:
        return dt.datetime(
            first_year + index // period, 1 + index % period * 12 // period, 1
        )

    def make_series(length: int) -> list[float]:
        pattern = [rng.uniform(-9, 9) for _ in range(period)]
        return [
            50
            + t / 3
            + pattern[t % period]
            + rng.gauss(0, 2)
            + 40 * (rng.random() < 0.02)
            for t in range(length)
        ]

    lengths = [1, 2, 4, 5, 7, 8, 10, 11, 12, 13, 2 * period - 1, 2 * period]
    repeated_series = [round(value * 4) / 4 for value in make_series(10 * period)]
    series = [
        *map(make_series, lengths),
        [7.5] * 6 * period,
        [t / 4 for t in range(6 * period)],
        [math.nan] * 30,
    ]
    series += [
        make_series(9 * period) + EDGE_CASE_VALUES + make_series(period),
        *[repeated_series] * (len(series_ids) // 3),
    ]
    series += [
        make_series(rng.randrange(9 * period, 15 * period))
        for _ in series_ids[len(series) :]
    ]
    rows = [
        (uid, to_timestamp(i), y)
        for uid, values in zip(series_ids[::-1], series)
        for i, y in enumerate(values)
    ]
    duplicate_rows = [
        (uid, ds, y + rng.randrange(3))
        for uid, ds, y in rows
        if uid == series_ids[0]
        for _ in range(8)
    ]
    return rows + duplicate_rows + [(uid, None, 1.0) for uid in series_ids[:3]]


def _make_prescription_months(rng: random.Random) -> list[tuple]:
    def make_row(code: str | None, index: int, cost: float | None) -> tuple:
        month = dt.datetime(2010 + index // 12, 1 + index % 12, rng.choice([1, 1, 28]))
        return month, None, "x", "A", code, 1.0, cost, rng.randrange(3), None

    lengths = {"A01": 40, "a01": 24, "A01 ": 23, "B02": 30, None: 5}
    rows = [
        make_row(code, index, rng.uniform(50, 90))
        for code, count in lengths.items()
        for index in range(count)
    ]
    rows += [
        make_row("A01", rng.randrange(40), rng.choice([*EDGE_CASE_VALUES, -1.5]))
        for _ in range(80)
    ]
    return [
        *rows,
        make_row("B02", 55, math.nan),
        (None, None, None, None, "A01", None, 5.0, 1, None),
    ]


def _make_zone_workbooks() -> list[tuple]:
    original_sheets = {
        "North": [
            ["Peak", "Month", "Energy", "Energy", 7],
            [1, 44197, 10, 99, "x"],
            [],
            [2, "2021-02", "12"],
            [3, 44255.5, 30],
            [4, "Budget", 40],
            [5, 1e300, None],
            [None, "2021-13"],
        ],
        "north ": [["Month", "Price"], ["2021-01", 2.5]],
        "Headers & no data": [["Month", "Energy"]],
        "Notes": [["About"], ["Month", "Energy"], [44197, 1]],
    }
    revised_sheets = {"North": [["Month", "Energy"], [44200, 11]]}
    modified_at = dt.datetime(2022, 1, 1)

    def to_xlsx(sheets: dict) -> bytes:
        return workbook({name: sheet_data_xml(rows) for name, rows in sheets.items()})

    return [
        ("b.xlsx", modified_at, to_xlsx(original_sheets)),
        ("c.xlsx", modified_at, to_xlsx(revised_sheets)),
        ("z.xlsx", modified_at - dt.timedelta(seconds=1), to_xlsx(revised_sheets)),
        ("empty.xlsx", modified_at, b""),
        ("cut.xlsx", modified_at, to_xlsx(original_sheets)[:200]),
        (
            "half.xlsx",
            modified_at,
            workbook({"Good": sheet_data_xml([["Month"], [44197]]), "Broken": "<row>"}),
        ),
    ]


def write_edge_case_tables(output_dir: Path) -> Path:
    rng = random.Random(7)
    cabins = ["Economy", "economy", "Economy ", None]
    tables = {
        "load_history": _make_load_history(rng),
        "temperature_history": _make_temperature_history(rng),
        "load_feed": _make_load_feed(rng),
        "model_forecasts": _make_model_forecasts(rng),
        "economy_years": _make_economy_years(rng),
        "employment_months": _make_panel_rows(
            rng, EDGE_CASE_IDS + [f"trade {n}" for n in range(17)], 12, 1990
        ),
        "production_quarters": _make_panel_rows(rng, list(range(30)), 4, 1999),
        "tourism_quarters": _make_panel_rows(
            rng, EDGE_CASE_IDS + [f"r{n}-s{n % 3}-p{n % 2}" for n in range(64)], 4, 2004
        ),
        "route_weeks": [
            (None, route, cabin, y)
            for route in EDGE_CASE_IDS
            for cabin in cabins
            for y in [*EDGE_CASE_VALUES, 1500]
        ],
        "prescription_months": _make_prescription_months(rng),
        "zone_workbooks": _make_zone_workbooks(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(output_dir, name, rows)
    return output_dir


def write_empty_tables(source_dir: Path, output_dir: Path) -> Path:
    for path in source_dir.iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return output_dir
