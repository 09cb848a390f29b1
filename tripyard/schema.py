"""Schemas, column lists and the period type shared by every layer."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# Raw delivery columns the cleaning keeps, with their Silver types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]

# Columns derived from the pickup and dropoff times.
DERIVED_FIELDS: list[tuple[str, T.DataType]] = [
    ("pickup_date", T.DateType()),
    ("pickup_year", T.IntegerType()),
    ("pickup_month", T.IntegerType()),
    ("pickup_dayofweek", T.IntegerType()),
    ("pickup_hour", T.IntegerType()),
    ("trip_duration_minutes", T.DoubleType()),
]

SILVER_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in TRIP_FIELDS + DERIVED_FIELDS]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
SILVER_PARTITIONS = ["pickup_year", "pickup_month"]

# Raw delivery schema as delivered (the delivery period lives in the path).
RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)
DELIVERY_KEYS = ["src_year", "src_month"]

# Columns profiled by the quality report of each layer.
BRONZE_CRITICAL = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
]
SILVER_CRITICAL = [
    "pickup_date",
    "pickup_year",
    "pickup_month",
    "passenger_count",
    "trip_distance",
    "total_amount",
    "trip_duration_minutes",
]

# Money columns that make up a trip's total.
MONEY_COMPONENTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

DAILY_KEYS = ["pickup_year", "pickup_month", "pickup_dayofweek"]
HOURLY_KEYS = DAILY_KEYS + ["pickup_hour"]

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("pickup_year", T.IntegerType()),
        T.StructField("pickup_month", T.IntegerType()),
        T.StructField("pickup_dayofweek", T.IntegerType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_trip_duration_min", T.DoubleType()),
        T.StructField("avg_tip_amount", T.DoubleType()),
        T.StructField("avg_passengers", T.DoubleType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("pickup_year", T.IntegerType()),
        T.StructField("pickup_month", T.IntegerType()),
        T.StructField("pickup_dayofweek", T.IntegerType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_trip_duration_min", T.DoubleType()),
    ]
)

_PERIOD_TEXT = re.compile(r"^(\d{4})-(\d{1,2})$")


@dataclass(frozen=True, order=True)
class Period:
    """One delivery month, the unit of work and of replacement."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not isinstance(self.year, int) or not isinstance(self.month, int):
            raise TypeError("year and month must be integers")
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be 1-12, got {self.month}")
        if not 1900 <= self.year <= 9999:
            raise ValueError(f"year out of range: {self.year}")

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse ``YYYY-MM`` (month may be unpadded)."""
        m = _PERIOD_TEXT.match(text.strip())
        if not m:
            raise ValueError(f"period must look like YYYY-MM, got {text!r}")
        return cls(int(m.group(1)), int(m.group(2)))

    @property
    def index(self) -> int:
        """Months since year 0, so consecutive months differ by one."""
        return self.year * 12 + self.month - 1

    def previous(self) -> "Period":
        return Period((self.index - 1) // 12, (self.index - 1) % 12 + 1)

    def next(self) -> "Period":
        return Period((self.index + 1) // 12, (self.index + 1) % 12 + 1)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"
