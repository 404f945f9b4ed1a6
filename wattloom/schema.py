"""Column names, measures and table schemas shared across the library."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ZONE = "zone_id"
TS = "ts"
SEQ = "ingest_seq"
CITY = "city_name"
LOAD = "total_load_actual"
REQUEST = "request_id"
PARSE_ERROR = "damage"
RAW_TEXT = "raw_text"
REASON = "reason"

RECORD_KEY = (ZONE, TS)
DOCUMENT_KEY = (ZONE, "record_id")


class GenerationSource(NamedTuple):
    name: str
    is_renewable: bool
    csv_header: str


# Generation sources in ID order, with their headers in the input CSV files.
GENERATION_SOURCES = (
    GenerationSource("biomass", True, "generation biomass"),
    GenerationSource(
        "fossil_brown_coal_lignite", False, "generation fossil brown coal/lignite"
    ),
    GenerationSource("fossil_gas", False, "generation fossil gas"),
    GenerationSource("fossil_hard_coal", False, "generation fossil hard coal"),
    GenerationSource("fossil_oil", False, "generation fossil oil"),
    GenerationSource(
        "hydro_pumped_storage_consumption",
        False,
        "generation hydro pumped storage consumption",
    ),
    GenerationSource(
        "hydro_run_of_river", True, "generation hydro run-of-river and poundage"
    ),
    GenerationSource("hydro_water_reservoir", True, "generation hydro water reservoir"),
    GenerationSource("nuclear", False, "generation nuclear"),
    GenerationSource("other", False, "generation other"),
    GenerationSource("other_renewable", True, "generation other renewable"),
    GenerationSource("solar", True, "generation solar"),
    GenerationSource("waste", True, "generation waste"),
    GenerationSource("wind_onshore", True, "generation wind onshore"),
)
SOURCE_NAMES = tuple(source.name for source in GENERATION_SOURCES)

# Cities in the Spanish grid's weather files, in ID order, with latitude and longitude.
SPANISH_CITIES = {
    "Madrid": (40.4168, -3.7038),
    "Barcelona": (41.3874, 2.1686),
    "Valencia": (39.4699, -0.3763),
    "Seville": (37.3891, -5.9845),
    "Bilbao": (43.2630, -2.9350),
}

# Weather-dependent sources whose generation is compared with prices.
SOLAR_AND_WIND = ("solar", "wind_onshore")

DEMAND_MEASURES = (LOAD, "price_actual", "price_day_ahead")
GENERATION_MEASURES = tuple(f"generation_{name}" for name in SOURCE_NAMES)
ENERGY_MEASURES = DEMAND_MEASURES + GENERATION_MEASURES
RAW_WEATHER_MEASURES = ("temp_k", "pressure", "humidity", "wind_speed", "clouds_all")
WEATHER_MEASURES = ("temp_c", "pressure", "humidity", "wind_speed", "clouds_all")

# Inclusive (min, max) bounds for valid readings: pressure in hPa, wind speed in m/s.
WEATHER_VALID_RANGES = {
    "pressure": (931.0, 1051.0),
    "wind_speed": (float("-inf"), 50.0),
}

# Day-ahead forecasts published in the energy feed, as (forecast column, actual column) pairs.
PUBLISHED_FORECASTS = {
    "load": ("total_load_forecast", LOAD),
    "solar": ("forecast_solar_day_ahead", "generation_solar"),
    "wind": ("forecast_wind_onshore_day_ahead", "generation_wind_onshore"),
    "price": ("price_day_ahead", "price_actual"),
}

# Maximum name lengths in the dimension tables, in characters.
MAX_CITY_NAME = 50
MAX_SOURCE_NAME = 60

AMOUNT_TYPE = DecimalType(10, 2)
_ID = LongType()
_TEXT = StringType()
_TIME = TimestampType()
_NUMBER = DoubleType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


DEMAND_STRUCT = _struct(**dict.fromkeys(DEMAND_MEASURES, _NUMBER))
GENERATION_MAP = MapType(_TEXT, _NUMBER)
WEATHER_ARRAY = ArrayType(
    _struct(city=_TEXT, **dict.fromkeys(WEATHER_MEASURES, _NUMBER))
)

_WRITE_REQUEST_SCHEMA = _struct(
    request_id=_ID, zone_id=_ID, verb=_TEXT, record_key=_TEXT, payload=_TEXT
)

# Required columns for each table. Additional columns are allowed.
TABLE_SCHEMAS = {
    "energy_feed": _struct(
        ingest_seq=_ID,
        zone_id=_ID,
        time_iso=_TEXT,
        **dict.fromkeys(ENERGY_MEASURES, _NUMBER),
    ),
    "weather_feed": _struct(
        ingest_seq=_ID,
        zone_id=_ID,
        dt_iso=_TEXT,
        city_name=_TEXT,
        **dict.fromkeys(RAW_WEATHER_MEASURES, _NUMBER),
    ),
    "cities": _struct(
        city_id=_ID,
        city_name=_TEXT,
        latitude=DecimalType(8, 5),
        longitude=DecimalType(8, 5),
    ),
    "generation_sources": _struct(
        source_id=_ID, source_name=_TEXT, is_renewable=BooleanType(), csv_header=_TEXT
    ),
    "energy_demand": _struct(
        zone_id=_ID, ts=_TIME, **dict.fromkeys(DEMAND_MEASURES, AMOUNT_TYPE)
    ),
    "energy_generation": _struct(
        zone_id=_ID, ts=_TIME, source_id=_ID, generation_mw=AMOUNT_TYPE
    ),
    "weather_observations": _struct(
        zone_id=_ID,
        ts=_TIME,
        city_id=_ID,
        temp_c=DecimalType(6, 2),
        pressure=DecimalType(7, 2),
        humidity=DecimalType(5, 1),
        wind_speed=DecimalType(6, 2),
        clouds_all=DecimalType(5, 1),
    ),
    "hourly_records": _struct(
        zone_id=_ID,
        record_id=_TIME,
        ts=_TIME,
        demand=DEMAND_STRUCT,
        generation=GENERATION_MAP,
        weather=WEATHER_ARRAY,
    ),
    "record_requests": _WRITE_REQUEST_SCHEMA,
    "document_requests": _WRITE_REQUEST_SCHEMA,
    "read_requests": _struct(
        request_id=_ID,
        zone_id=_ID,
        store=_TEXT,
        route=_TEXT,
        record_key=_TEXT,
        start_date=_TEXT,
        end_date=_TEXT,
        page_limit=IntegerType(),
        page_skip=IntegerType(),
    ),
    "history_responses": _struct(response_id=_ID, zone_id=_ID, payload=_TEXT),
}

# The column holding the raw timestamp string in each feed.
RAW_TIME_COLUMNS = {"energy_feed": "time_iso", "weather_feed": "dt_iso"}

FEEDS = tuple(RAW_TIME_COLUMNS)
FACT_TABLES = ("energy_demand", "energy_generation", "weather_observations")
DIMENSION_TABLES = ("cities", "generation_sources")

PRIMARY_KEYS = {
    "cities": ("city_id",),
    "generation_sources": ("source_id",),
    "energy_demand": RECORD_KEY,
    "energy_generation": (*RECORD_KEY, "source_id"),
    "weather_observations": (*RECORD_KEY, "city_id"),
    "hourly_records": DOCUMENT_KEY,
}

# Parent tables that each fact table references by foreign key.
PARENT_TABLES = {
    "energy_generation": ("energy_demand", "generation_sources"),
    "weather_observations": ("energy_demand", "cities"),
}

# Each dimension's unique name column and its maximum length.
UNIQUE_NAMES = {
    "cities": (CITY, MAX_CITY_NAME),
    "generation_sources": ("source_name", MAX_SOURCE_NAME),
}

# Non-nullable columns, in addition to the primary key.
NOT_NULL_COLUMNS = {
    "cities": (CITY,),
    "generation_sources": ("source_name", "is_renewable"),
    "energy_demand": (LOAD,),
}


def get_measure_types(table_name: str) -> dict[str, DecimalType]:
    """Return the decimal type of each measure column in a fact table."""
    return {
        field.name: field.dataType
        for field in TABLE_SCHEMAS[table_name]
        if isinstance(field.dataType, DecimalType)
    }
