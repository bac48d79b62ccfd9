"""Generators for small edge-case tables. All data, including the corrupted text, is synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast.functions.months import shift_month
from tallycast.models.trees import TREE_SCHEMA
from tallycast.operators.demand_features import FEATURES
from tallycast.operators.indicators import INDICATORS
from tallycast.sources.headers import COLUMN_ALIASES
from tallycast.sources.tables import SCHEMAS

EDGE_CASE_IDS = [
    *["A", "a", " A\t", "\u00a0A\u3000", "007", "7", "nan", "", "  ", None],
    *["\u00e9", "e\u0301", "\U0001f600"],
    *[
        'say "hi", ok',
        "two\nlines",
        "cr\rinside",
        "crlf\r\ninside",
        "back\\slash",
        "#1",
        "\uff21",
    ],
]
INDICATOR_NAMES = [indicator.name for indicator in INDICATORS]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    tables = {
        "order_lines": order_lines(rng),
        "sheet_rows": sheet_rows(rng),
        "product_catalog": [
            ("A", "tools", None),
            ("007", None, "x"),
            ("nan", "unknown", None),
        ],
        "customer_accounts": [
            ("A", 1),
            ("a", 2),
            ("7", None),
            ("nan", 3),
            (" A\t", 4),
            ("#1", 99),
        ],
        "indicator_history": indicator_history(rng),
        "indicator_releases": indicator_releases(rng),
        "indicator_files": indicator_files(rng),
        "product_predictions": product_predictions(rng),
        "forecast_log": forecast_log(rng),
        "predict_requests": predict_requests(rng),
        "model_trees": model_trees(rng),
        **generate_calendars(Random(seed)),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(name, TREE_SCHEMA)))
        records = [dict(zip(schema.names, row)) for row in rng.sample(rows, len(rows))]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def order_lines(rng: Random) -> list[tuple]:
    quantities = [0.0, 1.0, 2.0, 3.0, 5.0, 0.25, 40.0, -4.0, None, math.nan]
    rows = []
    for _ in range(900):
        month = shift_month(date(2017, 10, 1), rng.choice([*range(9), *range(10, 24)]))
        event_time = datetime(month.year, month.month, rng.choice([1, 4, 15, 28]))
        event_time += timedelta(microseconds=rng.choice([0, 1, 86_399_999_999]))
        loaded_at = event_time + timedelta(days=rng.choice([0, 1, 1, 70]))
        shipped = rng.choices([event_time, None], [20, 1])[0]
        product = rng.choice(["A", *rng.choices(EDGE_CASE_IDS, k=2)])
        line_quantities = rng.choices(quantities, k=2)
        rows.append(
            (
                product,
                rng.choice(EDGE_CASE_IDS),
                shipped,
                *line_quantities,
                None,
                loaded_at,
            )
        )
    return _with_duplicates(rows, rng)


def sheet_rows(rng: Random) -> list[tuple]:
    dates = [
        *["2018-11-04", "2017-10-15 00:30:00", "1/2/2019", "12/31/2019T23:59:59"],
        *[" 2020-02-29\u00a0", "2019-02-30", "43466", "2019-1-5", "13/1/2019"],
        *["2019-01-05 24:00:00", "2019-01-05 10:00"],
        *["2019-01-05 10:00:60", "2019-01-05Z", "", None],
    ]
    numbers = ["4", "+4", "-3", "1.2000E+01", ".5", "5.", " 6\t", "0"]
    numbers += ["1,200", "5d", "NaN", "1e999"]
    numbers += ["\u0664", "0x10", "1_0", "", None]
    column_values = dict(
        zip(COLUMN_ALIASES, [EDGE_CASE_IDS, EDGE_CASE_IDS, dates, numbers, numbers])
    )
    header_formatters = [
        str.upper,
        str.title,
        lambda name: f" {name}\n".replace("_", " \u00a0"),
    ]
    header_formatters += [lambda name: name.replace("_", "__")]
    rows = [(100, 1, []), (101, 0, ["Item No.", None]), (101, 1, ["x"])]
    for sheet in range(14):
        columns = rng.sample(
            [*column_values, *rng.sample(list(column_values), 2)], rng.choice([7, 7, 5])
        )
        header = [
            rng.choice(header_formatters)(rng.choice(COLUMN_ALIASES[name]))
            for name in columns
        ]
        header_row_no, *data_row_nos = sorted(
            rng.sample(range(-5, 200_000), rng.choice([1, 30, 30]))
        )
        rows.append((sheet, header_row_no, header))
        for row_no in data_row_nos:
            cells = [rng.choice(column_values[name]) for name in columns]
            rows.append((sheet, row_no, cells[: rng.choice([7, 7, 7, 4, 0])]))
    return rows


def indicator_history(rng: Random) -> list[tuple]:
    """Generate indicator series with different edge cases per market.

    Market 1 is complete, 2 is constant, 7 lacks GDP, and 8 has no month shared by all
    indicators. The rest have gaps.
    """
    rows = [(9, "GDP", date(2019, 1, 1), 1.0), (10, "gdp", date(2019, 1, 1), None)]
    for market, n_months in enumerate([60, 40, 70, 50, 14, 3, 30, 30], 1):
        for index, name in enumerate([*INDICATOR_NAMES, "building_permits"]):
            if market == 7 and name == "gdp":
                continue
            end = date(2010 if market == 8 and index == 0 else 2020, 1, 1)
            level = 100.0 * (index + market)
            for months_back in range(0, n_months, 3 if name == "gdp" else 1):
                level = (
                    0.1 if market == 2 else round(level * rng.uniform(0.95, 1.04), 1)
                )
                values = [level, None, math.nan, 0.0, level * 30]
                for day in (
                    [1]
                    if market < 3
                    else rng.choices([[1], [], [1, 28]], [90, 1, 5])[0]
                ):
                    value = (
                        level
                        if market < 3
                        else rng.choices(values, [250, 1, 1, 3, 3])[0]
                    )
                    rows.append(
                        (
                            market,
                            name,
                            shift_month(end, -months_back).replace(day=day),
                            value,
                        )
                    )
    return _with_duplicates(rows, rng)


def indicator_releases(rng: Random) -> list[tuple]:
    rows = []
    for release_id in rng.sample(range(1000), 250):
        observation_date = shift_month(date(2018, 10, 1), rng.randrange(18))
        month = shift_month(observation_date, rng.randrange(6))
        published_at = datetime(month.year, month.month, 15) + timedelta(
            seconds=rng.randint(-1, 1)
        )
        series_key = rng.choice([1, 11]), rng.choice(["gdp", "retail_sales", "Other"])
        value = rng.choices([float(release_id), None, math.nan], [8, 1, 1])[0]
        rows.append((release_id, *series_key, observation_date, value, published_at))
    return _with_duplicates(rows, rng)


def indicator_files(rng: Random) -> list[tuple]:
    values = ["1", " 2.5 ", "-3e1", "7", "8", "9", "", "NA", "NaN", ".", "1e999", "\t4"]
    malformed_lines = [
        *[""] * 25,
        "2019-02-30,1",
        "1/2/2019,1",
        "2019-01-01",
        "2019-01-01,1,2",
        " ",
        ",5",
    ]
    rows = [
        ("m20/gdp.csv", 20, "gdp", ""),
        ("m20/retail_sales.csv", 20, "retail_sales", "observation_date,x"),
        ("m20/other.csv", 20, "other", "DATE,x\n2019-01-01,1\n"),
        ("m21/gdp.csv", 21, "gdp", "\nobservation_date,x\n2019-01-01,1"),
    ]
    for market in range(10):
        for name in INDICATOR_NAMES:
            days = [
                date(2019, rng.randint(1, 8), rng.choice([1, 28])) for _ in range(12)
            ]
            days = rng.choice([days, sorted(days), sorted(set(days))])
            lines = [f"{day} ,{rng.choice(values)}" for day in days]
            lines.insert(rng.randrange(len(lines)), rng.choice(malformed_lines))
            text = rng.choice(["\n", "\r\n"]).join(
                [" observation_date ,value", *lines, ""]
            )
            rows.append((f"m{market}/{name}.csv", market, name, text))
    return rows


def product_predictions(rng: Random) -> list[tuple]:
    tied_products = "idle", "Idle", "\U0001f4a4", "\uff5a"
    rows = [(date(2019, 12, 1), name, 0.0, 2.0) for name in tied_products]
    for _ in range(150):
        month = date(2019, rng.choice([2, 3, 5, 6, 7, 9, 11, 12]), 1)
        actual = rng.choice([0.0, 0.0, -2.0, 3.0, 16.0])
        rows.append((month, rng.choice(EDGE_CASE_IDS), actual, rng.randrange(20) / 4))
    return _with_duplicates(rows, rng)


def forecast_log(rng: Random) -> list[tuple]:
    def maybe_corrupt(value: float) -> float | None:
        return rng.choices([value, None, math.nan, 0.0], [25, 1, 1, 1])[0]

    rows = [
        (9, "new", date(2019, month, 1), 10.0, 12.0, 10.0, 14.0) for month in (1, 2, 3)
    ]
    rows += [
        (8, "a", date(2019, 1, 1), 5.0, 5.0, None, 6.0),
        (8, "b", date(2019, 2, 1), 5.0, -1.0),
    ]
    for market in range(4):
        for model in ("a", "b", "B"):
            for months_back in rng.sample(range(24), 21):
                forecast = 100.0 + rng.randint(-20, 20)
                values = (
                    100.0 + rng.randint(-9, 9),
                    forecast,
                    forecast - 15,
                    forecast + 15,
                )
                month = shift_month(date(2019, 12, 1), -months_back)
                rows.append((market, model, month, *map(maybe_corrupt, values)))
    return _with_duplicates(rows, rng)


def predict_requests(rng: Random) -> list[tuple]:
    values = [0, 1, 2.5, -7, 1e18, None, "3", True, [1], {"a": 1}]
    weights = [60, 60, 60, 20, 5, 0.3, 0.3, 0.3, 0.3, 0.3]
    payloads = [None, "", "null", "42", "[]", "{}", "[1]", "<rows/>"]
    payloads.append(json.dumps(dict.fromkeys(FEATURES, 1)))
    for _ in range(60):
        names = rng.sample([*FEATURES, "comment"], rng.choices([19, 18], [6, 1])[0])
        records = [
            dict(zip(names, rng.choices(values, weights, k=19)))
            for _ in range(rng.randint(1, 3))
        ]
        columns = {name: [record[name] for record in records] for name in names}
        text = json.dumps(rng.choice([records, columns]), indent=rng.choice([None, 2]))
        payloads.append(rng.choices([text, text[:-3], text + "]"], [10, 1, 1])[0])
    rows = [
        (f"r{index}", datetime(2020, 1, 1), payload)
        for index, payload in enumerate(payloads)
    ]
    return _with_duplicates(rows, rng)


def generate_calendars(rng: Random) -> dict[str, list[tuple]]:
    days = [date(2017, 8, 1) + timedelta(offset) for offset in range(900)]
    readings = [-3.0, 0.0, 12.5, 30.0, None, math.nan]
    weather_keys = [(market, day) for market in (1, 2) for day in rng.sample(days, 60)]
    weather = [(*key, *rng.choices(readings, k=2)) for key in weather_keys]
    holiday_dates = rng.choices(days[::20], k=70)
    holidays = [(day, rng.choice([None, 1, 3]), None) for day in holiday_dates]
    campaigns = []
    for campaign_id, start in enumerate(rng.sample(days, 50)):
        end = start + timedelta(rng.choice([-1, 0, 9, 45, 9000]))
        (end,) = rng.choices([end, None], [9, 1])
        campaigns.append((campaign_id, rng.choice(EDGE_CASE_IDS), start, end))
    tables = dict(
        market_weather=weather, holiday_calendar=holidays, product_campaigns=campaigns
    )
    return {name: _with_duplicates(rows, rng) for name, rows in tables.items()}


def model_trees(rng: Random) -> list[tuple]:
    def make_leaf() -> tuple:
        return None, None, None, None, rng.uniform(-0.3, 0.4)

    def make_split(left: int, right: int) -> tuple:
        return rng.choice(FEATURES), rng.uniform(0, 5), left, right, None

    trees = [
        (
            tree_id,
            [make_split(3, 1), make_split(4, 2), make_leaf(), make_leaf(), make_leaf()],
        )
        for tree_id in range(30)
    ]
    return [(-1, [make_leaf()]), *trees]


def _with_duplicates(rows: list[tuple], rng: Random) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[-1:] * (len(rows) // 2)
