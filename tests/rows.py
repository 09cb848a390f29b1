"""Small hand-built raw deliveries for operator tests."""

from __future__ import annotations

from datetime import datetime

from tripyard.schema import RAW_SCHEMA
from pyspark.sql import types as T

NAN = float("nan")

RAW_WITH_PERIOD = T.StructType(
    [T.StructField("src_year", T.IntegerType()), T.StructField("src_month", T.IntegerType())] + RAW_SCHEMA.fields
)


def ts(text: str | None) -> datetime | None:
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(text, fmt)


def raw_row(
    pickup, dropoff, passengers, distance, fare, tip, total, src=(2024, 2), vendor=1, pu=1, do=1,
    payment=1, flag="N", extra=None,
):
    """One raw delivery row; money columns other than fare, tip and total are left NULL unless given."""
    extra = extra or {}
    values = {
        "src_year": src[0], "src_month": src[1], "VendorID": vendor,
        "tpep_pickup_datetime": ts(pickup), "tpep_dropoff_datetime": ts(dropoff),
        "passenger_count": passengers, "trip_distance": distance, "RatecodeID": 1.0,
        "store_and_fwd_flag": flag, "PULocationID": pu, "DOLocationID": do, "payment_type": payment,
        "fare_amount": fare, "extra": None, "mta_tax": None, "tip_amount": tip, "tolls_amount": None,
        "improvement_surcharge": None, "total_amount": total, "congestion_surcharge": None,
        "Airport_fee": None, "cbd_congestion_fee": None,
    }
    values.update(extra)
    return tuple(values[f.name] for f in RAW_WITH_PERIOD.fields)


# Fourteen edge rows of delivery 2024-02 (all IDs 1), with what the cleaning makes of them.
EDGE_ROWS = [
    raw_row("2024-02-04 08:00:00", "2024-02-04 08:10:00", 1.0, 2.0, 10.0, 2.0, 12.0),  # weekday 1, hour 8, 10 min
    raw_row("2024-02-04 08:30:00", "2024-02-04 08:50:20", 2.0, 5.0, 20.0, None, 20.0),  # 20.33 min, tip NULL
    raw_row("2024-02-10 23:50:00", "2024-02-11 00:05:00", 1.9, 3.0, 15.0, 3.0, 18.0),  # 1 passenger, weekday 7
    raw_row("2024-02-05 09:00:00", "2024-02-05 09:10:00", 0.9, 1.0, 8.0, 0.0, 8.0),  # dropped: casts to 0
    raw_row("2024-02-05 09:00:00", "2024-02-05 09:10:00", None, 1.0, 8.0, 0.0, 8.0),  # dropped
    raw_row("2024-02-05 09:00:00", "2024-02-05 09:10:00", 1.0, 0.0, 8.0, 0.0, 8.0),  # dropped
    raw_row("2024-02-05 09:00:00", "2024-02-05 09:10:00", 1.0, 1.0, -8.0, 0.0, -8.0),  # dropped, negative
    raw_row("2024-02-05 09:00:00", "2024-02-05 09:10:00", 1.0, 1.0, 0.0, 0.0, 0.0),  # dropped, not negative
    raw_row("2024-02-05 10:00:00", "2024-02-05 09:55:00", 1.0, 1.0, 6.0, 1.0, 7.0),  # kept, -5.0 min
    raw_row("2024-02-05 10:30:00", None, 3.0, NAN, NAN, 0.0, 9.0),  # kept, NULL duration
    raw_row("2024-02-29 12:00:00.900000", "2024-02-29 12:00:01.100000", 1.0, 0.1, 3.0, 0.0, 3.0),  # 0.02 min
    raw_row("2024-01-31 23:55:00", "2024-02-01 00:10:00", 1.0, 4.0, 14.0, 1.0, 15.0),  # stray, month 1
    raw_row(None, "2024-02-06 07:00:00", 1.0, 2.0, 10.0, 0.0, 10.0),  # stray, NULL pickup
    raw_row("2024-02-04 08:00:00", "2024-02-04 08:10:00", 1.0, 2.0, 10.0, 2.0, 12.0),  # repeat of row 1
]


def edge_frame(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_WITH_PERIOD)
