"""Small raw trip rows built by the tests, the folder of the test tables, and rows made comparable."""

from __future__ import annotations

import datetime as dt
import math
import os

from tripmart.schema import RAW_TRIP_SCHEMA

# An ordinary January 2024 trip: Sunday 08:00 to 08:30, 5 miles, $20 fare.
BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2024, 1, 7, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 7, 8, 30, 0),
    "passenger_count": 1,
    "trip_distance": 5.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 132,
    "DOLocationID": 48,
    "payment_type": 1,
    "fare_amount": 20.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 24.5,
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
    "zone_entry_fee": None,
    "batch_year": 2024,
    "batch_month": 1,
}


def raw_row(**changes) -> tuple:
    row = dict(BASE, **changes)
    return tuple(row[f.name] for f in RAW_TRIP_SCHEMA.fields)


def raw_frame(spark, *rows):
    return spark.createDataFrame(list(rows), RAW_TRIP_SCHEMA)


def at(h, m=0, s=0, us=0, day=7, month=1, year=2024):
    return dt.datetime(year, month, day, h, m, s, us)


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root.rstrip("/")


def normalize(value):
    """A comparable form of one cell: NaN and -0.0 made equal to themselves."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return 0.0 if value == 0 else value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
