"""Small test tables with the data quality problems found in real data. All values are synthetic.

Zone 1 holds most rows, including hundreds of duplicates of one reading and of writes to one hot key. Zone 2 has
gaps, zone 3 is constant, zone 4 has no load, zone 5 has one reading and zone 6 lies entirely in the holdout period.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wattloom import schema
from wattloom.schema import DEMAND_MEASURES, LOAD, SOURCE_NAMES, WEATHER_MEASURES

HOT_KEY_TIMESTAMP = datetime(2017, 12, 28, 10, tzinfo=UTC)
OBJECT_ID = "0123456789abcdefABCDEF00"
CITIES = ["Ávila", "avila", "L'Alcora, Nord", "𝒵ala"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2018",
    " 2018-01-01",
    "2018-01-01\n",
    "2018-02-30",
    "2018-01-01 24:00:00",
    "2018-01-01 10:00",
    "2018-01-01 10:00:60",
    "2018-01-01T10:00:00+18:01",
    "2018-01-01T10:00:00.1234567",
    "2018-01-01t10:00:00",
    "2018-01-01Z",
]
_MISSING_VALUES = [None, None, math.nan, math.inf, -math.inf]
_FORECAST_COLUMNS = [
    "total_load_forecast",
    "forecast_solar_day_ahead",
    "forecast_wind_onshore_day_ahead",
]
_WEATHER_DESCRIPTION_FIELDS = [
    (name, pa.string())
    for name in ("weather_main", "weather_description", "weather_icon")
]
_EXTRA_FIELDS = {
    "energy_feed": [(name, pa.float64()) for name in _FORECAST_COLUMNS],
    "weather_feed": [
        ("wind_deg", pa.int64()),
        ("weather_id", pa.int32()),
        *_WEATHER_DESCRIPTION_FIELDS,
    ],
}

# Deliberately malformed or ill-typed JSON.
_MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "7",
    "null",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    "{}{}",
]
_EDGE_CASE_NUMBERS = [
    "null",
    '"12"',
    "true",
    "[1]",
    "1e8",
    "99999999.995",
    "-99999999.994",
    "1.005",
    "-2.675",
    "25e-3",
    "9" * 45,
]
_EDGE_CASE_FIELDS = {
    "timestamp": ["null", "20180101", '"soon"'],
    "demand": [
        "null",
        "{}",
        "[]",
        '{"total_load_actual": "1"}',
        '{"Price_actual": "x", "price_actual": null}',
    ],
    "generation": [
        "null",
        "{}",
        "[]",
        '{"b": null, "B": 1, "é": 2, "b": 3}',
        '{"solar": false}',
        '"{}"',
    ],
    "weather": [
        "null",
        "[]",
        "[null]",
        "[{}]",
        '[{"city": 3}]',
        '[{"temp_c": "3"}]',
        '[{"city": null, "x": []}]',
        "{}",
    ],
}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [
                *to_arrow_schema(schema.TABLE_SCHEMAS[table_name]),
                *_EXTRA_FIELDS.get(table_name, []),
            ]
        ),
    )


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> None:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")


def make_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    return {name: list(getattr(generator, name)()) for name in schema.TABLE_SCHEMAS}


class _TableGenerator(Random):
    """Seeded test data generator with one method per table."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        zone_ranges = {
            1: ("2017-12-20", 20, 1100),
            2: ("2017-12-19", 60, 400),
            3: ("2017-02-17", 60, 300),
        }
        zone_ranges |= {
            4: ("2015-03-28", 60, 40),
            5: ("2016-02-29", 60, 1),
            6: ("2018-05-25", 60, 230),
        }
        self.keys = [
            (
                zone,
                datetime.fromisoformat(f"{start}T00:00Z")
                + timedelta(minutes=step * index),
            )
            for zone, (start, step, count) in zone_ranges.items()
            for index in range(count)
            if zone != 2 or (index % 17 and not 100 < index < 150)
        ]
        self.keys += [
            (2, HOT_KEY_TIMESTAMP + timedelta(microseconds=250)),
            (4, datetime(2015, 9, 1, 0, 0, 0, 500_000, UTC)),
        ]

    def mostly(self, default, alternatives: list, replacement_rate: float = 0.1):
        return (
            self.choice(alternatives) if self.random() < replacement_rate else default
        )

    def spelled(self, ts: datetime) -> str | None:
        local_ts = ts.astimezone(
            timezone(timedelta(minutes=self.choice([0, 0, 60, 120, -570, 1080])))
        )
        text = local_ts.isoformat(self.choice("T ")).replace(
            "+00:00", self.choice(["+00:00", "Z", ""])
        )
        return self.mostly(text.removesuffix("T00:00:00"), INVALID_TIMESTAMPS, 0.04)

    def load(self, zone: int, ts: datetime) -> float:
        daily_cycle = 300 * math.sin(ts.hour * math.tau / 24)
        return (
            1234.1
            if zone == 3
            else round(1000 * zone + daily_cycle + self.gauss(0, 9), 1)
        )

    def amount(self, max_steps: int, scale: int = 2) -> Decimal | None:
        return self.mostly(
            Decimal(self.randrange(-max_steps // 10, max_steps) * 25).scaleb(-scale),
            [None],
        )

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        return [
            row | {id_column: row_id}
            for row, row_id in zip(rows, self.sample(range(3 * len(rows)), len(rows)))
        ]

    def shipped(self, rows: list[dict], id_column: str) -> list[dict]:
        rows_with_ids = self.numbered(rows, id_column)
        return rows_with_ids + rows_with_ids[::9] + rows_with_ids[:1] * 50

    def energy_feed(self):
        rows = []
        for zone, ts in self.keys + self.keys[::11] + [(1, HOT_KEY_TIMESTAMP)] * 300:
            row = {
                name: self.randrange(900) / 8
                for name in (*schema.ENERGY_MEASURES, *_FORECAST_COLUMNS)
            }
            for name in ("price_day_ahead", "generation_waste"):
                row[name] = self.mostly(
                    row[name], [999999999.0, 99999999.995, -0.0], 0.02
                )
            row |= {LOAD: None if zone == 4 else self.load(zone, ts)}
            row |= (
                {"price_actual": None, "generation_solar": None}
                if 22 <= ts.day <= 26
                else {}
            )
            rows.append(
                {
                    name: self.mostly(value, _MISSING_VALUES)
                    for name, value in row.items()
                }
            )
            rows[-1] |= {"zone_id": zone, "time_iso": self.spelled(ts)}
        return self.numbered([*rows, {"zone_id": -7}], "ingest_seq")

    def weather_feed(self):
        rows = []
        for zone, ts in (
            self.keys[::2]
            + self.keys[::14]
            + [(1, HOT_KEY_TIMESTAMP)] * 200
            + [(8, HOT_KEY_TIMESTAMP)]
        ):
            for city in CITIES[: 1 + zone % 4]:
                dirty_names = [
                    f" {city}\t",
                    f"\xa0{city}",
                    f"{city}\u3000",
                    f"\x1f{city}",
                    city.upper(),
                ]
                dirty_names += [" ", "", None, "é" * 51]
                values = {
                    "temp_k": self.randrange(27_000_0, 30_000_0, 5) / 1000,
                    "pressure": self.mostly(
                        self.randrange(990, 1030), [0, 930.9, 931, 1051, 1051.1, 101325]
                    ),
                    "humidity": (
                        None
                        if city == "avila"
                        else self.mostly(self.randrange(100), [9999.95], 0.02)
                    ),
                    "wind_speed": self.mostly(self.randrange(12), [50, 50.1, -1]),
                    "clouds_all": self.choice([0.0, -0.0, 50.0]),
                }
                row = {
                    name: self.mostly(value, _MISSING_VALUES)
                    for name, value in values.items()
                }
                row |= {
                    "zone_id": zone,
                    "dt_iso": self.spelled(ts),
                    "city_name": self.mostly(city, dirty_names),
                }
                row |= {"wind_deg": self.mostly(90, [None, 0])}
                row |= {"weather_description": self.mostly("", [None, 'a,"b"\\\r\nc'])}
                rows.append(row)
        return self.numbered(rows + rows[::40], "ingest_seq")

    def cities(self):
        return [
            {"city_id": city_id, "city_name": name}
            for city_id, name in enumerate(CITIES[:3], start=1)
        ]

    def generation_sources(self):
        columns = schema.TABLE_SCHEMAS["generation_sources"].names
        return [
            dict(zip(columns, (100 - index, *source)))
            for index, source in enumerate(schema.GENERATION_SOURCES)
        ]

    def energy_demand(self):
        for zone, ts in self.keys:
            prices = {
                name: None if zone == 2 else self.amount(300)
                for name in DEMAND_MEASURES[1:]
            }
            yield {
                "zone_id": zone,
                "ts": ts,
                LOAD: Decimal(str(self.load(zone, ts))),
                **prices,
            }

    def energy_generation(self):
        for zone, ts in self.keys[::3]:
            for source_id in self.sample([100, 98, 89, 87, 1], 4):
                generation_mw = self.amount(9000) if zone != 4 else 0
                yield {
                    "zone_id": zone,
                    "ts": ts,
                    "source_id": source_id,
                    "generation_mw": generation_mw,
                }

    def weather_observations(self):
        measure_types = schema.get_measure_types("weather_observations")
        for zone, ts in self.keys[::3]:
            for city_id in self.sample([1, 2, 3], self.randrange(4)):
                values = {
                    name: self.amount(90, data_type.scale)
                    for name, data_type in measure_types.items()
                }
                values |= {"temp_c": Decimal("7.1")} if zone == 3 else {}
                yield {"zone_id": zone, "ts": ts, "city_id": city_id} | values

    def document_parts(self, missing_values: list) -> dict:
        def generate_measures(names) -> dict:
            return {
                name: self.mostly(self.randrange(4000) / 200, missing_values)
                for name in names
            }

        weather = [
            {
                "city": self.mostly(city, [None, "avila"]),
                **generate_measures(WEATHER_MEASURES),
            }
            for city in CITIES
        ]
        generation = generate_measures(self.sample(SOURCE_NAMES, 3))
        return {
            "demand": generate_measures(DEMAND_MEASURES),
            "generation": generation,
            "weather": weather,
        }

    def hourly_records(self):
        for zone, ts in dict.fromkeys(
            [*self.keys[::4], (1, HOT_KEY_TIMESTAMP), (9, HOT_KEY_TIMESTAMP)]
        ):
            nested_fields = self.document_parts(_MISSING_VALUES)
            yield {
                "zone_id": zone,
                "record_id": ts,
                "ts": self.mostly(
                    ts, [None, HOT_KEY_TIMESTAMP, datetime(2018, 6, 1, 23, tzinfo=UTC)]
                ),
                "demand": self.mostly(nested_fields["demand"], [None]),
                "generation": self.mostly(nested_fields["generation"], [None, {}]),
                "weather": self.mostly(nested_fields["weather"], [None, [], [None]]),
            }

    def writes(self, generate_fields) -> list[dict]:
        rows = []
        for zone, ts in (
            self.keys[::8] * 3
            + [(1, HOT_KEY_TIMESTAMP)] * 400
            + [(10, HOT_KEY_TIMESTAMP)] * 9
        ):
            fields = [
                field
                for field in generate_fields(json.dumps(self.spelled(ts)))
                if self.random() < 0.8
            ]
            payload = (
                "{" + ", ".join(f'"{name}": {value}' for name, value in fields) + "}"
            )
            http_method = self.mostly(
                self.choice(["POST", "POST", "PUT", "PATCH", "DELETE"]),
                ["post", "GET"],
                0.03,
            )
            key = self.mostly(self.spelled(ts), [OBJECT_ID, OBJECT_ID + "\n"], 0.04)
            rows.append(
                {
                    "zone_id": zone,
                    "verb": http_method,
                    "record_key": key,
                    "payload": self.mostly(payload, _MALFORMED_PAYLOADS),
                }
            )
        return self.shipped(rows, "request_id")

    def record_requests(self):
        def generate_fields(ts_json: str) -> list[tuple[str, str]]:
            names = [
                *DEMAND_MEASURES,
                self.choice(["price_actual", "Price_Actual", "note"]),
            ]
            values = [
                (name, self.mostly(f"{self.uniform(-9, 900):.3f}", _EDGE_CASE_NUMBERS))
                for name in names
            ]
            return [
                ("timestamp", self.mostly(ts_json, ["null"])),
                ("ts", ts_json),
                *values,
            ]

        return self.writes(generate_fields)

    def document_requests(self):
        def generate_fields(ts_json: str) -> list[tuple[str, str]]:
            json_fields = {
                name: json.dumps(value)
                for name, value in self.document_parts([None]).items()
            }
            json_fields["timestamp"] = self.mostly(ts_json, ['"2016-01-01"'])
            return [
                (name, self.mostly(text, _EDGE_CASE_FIELDS[name]))
                for name, text in json_fields.items()
            ]

        return self.writes(generate_fields)

    def read_requests(self):
        rows = []
        for zone, ts in (
            self.keys[::8]
            + [(1, HOT_KEY_TIMESTAMP)] * 300
            + [(11, HOT_KEY_TIMESTAMP)] * 20
        ):
            end = ts + timedelta(hours=self.choice([-1, 0, 5, 70, 9000]))
            rows.append(
                {
                    "zone_id": zone,
                    "store": self.mostly(
                        self.choice(["records", "documents"]), ["Records"], 0.02
                    ),
                    "route": self.choice(["record", "latest", "range", "list"]),
                    "record_key": self.mostly(self.spelled(ts), [OBJECT_ID]),
                    "start_date": self.mostly(self.spelled(ts), [None], 0.2),
                    "end_date": self.mostly(self.spelled(end), [None], 0.2),
                    "page_limit": self.choice([None, 1, 7, 64, 65, 1000, 0, 1001]),
                    "page_skip": self.choice([None, 0, 3, 64, 290, -1, 2**31 - 1]),
                }
            )
        return self.shipped(rows, "request_id")

    def history_responses(self):
        invalid_payloads = [
            *_MALFORMED_PAYLOADS,
            '[{"ts": "2018-01-01"}',
            '{"detail": "gone"}',
        ]
        rows = [{"zone_id": 1, "payload": payload} for payload in invalid_payloads]
        for zone in (2, 2, 3, 4, 5):
            elements = [
                {
                    "ts": self.spelled(ts),
                    LOAD: self.mostly(self.load(zone, ts), [None, "7", True]),
                    "price_actual": 5,
                }
                for key_zone, ts in self.keys
                if key_zone == zone
            ]
            elements = [
                self.mostly(element, [None, 3, [], {"TS": "2018-01-01"}])
                for element in elements
            ]
            rows.append({"zone_id": zone, "payload": json.dumps(elements)})
        return self.shipped(rows, "response_id")
