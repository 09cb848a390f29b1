"""Jobs that profile raw deliveries and cleaned trips.

Row-level jobs return one row per raw row (casts, calendar, duration) or
per kept row (validity, cleaning); the others are one aggregation per
delivery, vendor or column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.calendar import calendar_columns, duration_minutes
from tripyard.functions.casts import cast_column
from tripyard.operators import profiles
from tripyard.operators.clean import DROPOFF, PICKUP, cast_project as cast_rows
from tripyard.operators.clean import clean_trips as clean_rows
from tripyard.operators.clean import valid_trips as keep_valid
from tripyard.operators.quality import quality_report
from tripyard.plans.sql import nan_sql, CLEAN_TRIPS_CTE, SILVER_SELECT
from tripyard.schema import DELIVERY_KEYS, RAW_SCHEMA, Period
from tripyard.session import use_utc
from tripyard.sources.tables import trip_records

_TIMESTAMP = "timestamp"


def cast_project(spark: SparkSession, root: str) -> DataFrame:
    """The ten typed trip columns of every raw row."""
    use_utc(spark)
    return cast_rows(trip_records(spark, root))


def valid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows with positive passengers, distance and total."""
    use_utc(spark)
    return keep_valid(cast_rows(trip_records(spark, root)))


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row that passes the validity rule, in the 16-column Silver shape."""
    use_utc(spark)
    return clean_rows(trip_records(spark, root))


def pickup_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date, year, month, weekday and hour of each raw pickup."""
    use_utc(spark)
    ts = cast_column(F.col(PICKUP), _TIMESTAMP)
    cal = calendar_columns(F.col(PICKUP))
    return trip_records(spark, root).select(ts.alias(PICKUP)).select(
        PICKUP, *[c.alias(n) for n, c in cal.items()]
    )


def trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Duration in minutes of each raw trip."""
    use_utc(spark)
    typed = trip_records(spark, root).select(
        cast_column(F.col(PICKUP), _TIMESTAMP).alias(PICKUP),
        cast_column(F.col(DROPOFF), _TIMESTAMP).alias(DROPOFF),
    )
    return typed.withColumn("trip_duration_minutes", duration_minutes(F.col(PICKUP), F.col(DROPOFF)))


def stray_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips per delivery and actual pickup month; strays flagged."""
    use_utc(spark)
    return profiles.stray_matrix(clean_rows(trip_records(spark, root), carry=DELIVERY_KEYS))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per delivery picked up before, inside or after the month, or without pickup."""
    return profiles.late_arrivals(trip_records(spark, root))


def null_or_nan_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL-or-NaN count of every raw column, with the table's row count."""
    return profiles.null_or_nan_counts(trip_records(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats among raw rows per delivery."""
    return profiles.duplicate_report(trip_records(spark, root))


def dedup_trips(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows with exact repeats removed."""
    return profiles.dedup(trip_records(spark, root))


def dq_report_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Quality report of each raw delivery (six critical columns)."""
    rep = quality_report(trip_records(spark, root), layer="Bronze", by=DELIVERY_KEYS)
    return rep.drop("missing_columns")


def dq_report_silver(spark: SparkSession, root: str) -> DataFrame:
    """Quality report of each delivery after cleaning, strays included (seven columns)."""
    use_utc(spark)
    clean = clean_rows(trip_records(spark, root), carry=DELIVERY_KEYS)
    return quality_report(clean, layer="Silver", by=DELIVERY_KEYS).drop("missing_columns")


CUSTOM_COLUMNS = ("tip_amount", "RatecodeID", "trip_type", "airport_fee")


def dq_custom_columns(
    spark: SparkSession,
    root: str,
    period: Period = Period(2025, 1),
    columns: Sequence[str] = CUSTOM_COLUMNS,
) -> DataFrame:
    """Quality report of one raw delivery over a caller-given column list.

    Names match case-sensitively; the ones the delivery lacks are listed in
    ``missing_columns`` and do not change the status.
    """
    raw = trip_records(spark, root)
    delivery = raw.where(
        (F.col("src_year") == period.year) & (F.col("src_month") == period.month)
    ).drop(*DELIVERY_KEYS)
    rep = quality_report(delivery, layer="Bronze", critical_columns=list(columns))
    return rep.select("total_rows", "null_counts", "missing_columns", "status")


def vendor_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery and vendor: missing passengers, bad distance and total, flex rows, drop share."""
    return profiles.vendor_quality(trip_records(spark, root))


def voided_trip_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: void rows and how many cancel an original trip."""
    return profiles.voided_trip_pairs(trip_records(spark, root))


def fare_component_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: rows whose total disagrees with its money components."""
    return profiles.fare_component_mismatch(trip_records(spark, root))


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: clean trips with implausible duration or speed."""
    use_utc(spark)
    return profiles.speed_outliers(clean_rows(trip_records(spark, root), carry=DELIVERY_KEYS))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery and payment type: rows and money totals."""
    return profiles.payment_mix(trip_records(spark, root))


def congestion_fee_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: congestion surcharge and central-zone fee totals and NULL counts."""
    return profiles.congestion_fee_totals(trip_records(spark, root))


def store_and_forward_share(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor: store-and-forward flags read ignoring case and surrounding white space."""
    return profiles.store_and_forward_share(trip_records(spark, root))


# ---------------------------------------------------------------------------
# SQL statements of the jobs above (DuckDB, over a view named trip_records).

_ALL_COLUMNS = ["src_year", "src_month"] + [f.name for f in RAW_SCHEMA.fields]
_FLOATING = {f.name for f in RAW_SCHEMA.fields if f.dataType.typeName() in ("double", "float")}
_ALL_QUOTED = ", ".join(f'"{c}"' for c in _ALL_COLUMNS)
_TYPED_SELECT = """
  VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  PULocationID, DOLocationID, fare_amount, tip_amount, total_amount
"""

CAST_PROJECT_SQL = CLEAN_TRIPS_CTE + f"SELECT {_TYPED_SELECT} FROM typed"
VALID_TRIPS_SQL = CLEAN_TRIPS_CTE + f"""
SELECT {_TYPED_SELECT} FROM typed
WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0
"""
CLEAN_TRIPS_SQL = CLEAN_TRIPS_CTE + f"SELECT {SILVER_SELECT} FROM clean"
PICKUP_CALENDAR_SQL = """
SELECT CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
FROM trip_records
"""
TRIP_DURATION_SQL = """
SELECT CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
       round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2)
         AS trip_duration_minutes
FROM trip_records
"""
STRAY_MATRIX_SQL = CLEAN_TRIPS_CTE + """
SELECT src_year, src_month, pickup_year, pickup_month, count(*) AS trips,
       NOT coalesce(pickup_year = src_year AND pickup_month = src_month, false) AS is_stray
FROM clean GROUP BY src_year, src_month, pickup_year, pickup_month
"""
LATE_ARRIVALS_SQL = """
WITH b AS (
  SELECT src_year, src_month, tpep_pickup_datetime AS p,
         make_timestamp(src_year, src_month, 1, 0, 0, 0) AS s,
         make_timestamp(CAST((src_year * 12 + src_month) // 12 AS BIGINT),
                        CAST((src_year * 12 + src_month) % 12 + 1 AS BIGINT), 1, 0, 0, 0) AS n
  FROM trip_records
)
SELECT src_year, src_month, count(*) AS rows_total,
       count(*) FILTER (WHERE p < s) AS rows_before,
       count(*) FILTER (WHERE p >= s AND p < n) AS rows_in_period,
       count(*) FILTER (WHERE p >= n) AS rows_after,
       count(*) FILTER (WHERE p IS NULL) AS rows_null_pickup,
       CAST(max(CASE WHEN p < s THEN (epoch_us(s) - epoch_us(p)) // 86400000000 END) AS INTEGER)
         AS max_days_early
FROM b GROUP BY src_year, src_month
"""


def _missing(c: str) -> str:
    q = f'"{c}"'
    return f"{q} IS NULL OR {nan_sql(q)}" if c in _FLOATING else f"{q} IS NULL"


NULL_OR_NAN_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS n_missing, "
    f"count(*) AS total_rows FROM trip_records"
    for c in _ALL_COLUMNS
)
DUPLICATE_REPORT_SQL = f"""
WITH g AS (SELECT {_ALL_QUOTED}, count(*) AS copies FROM trip_records GROUP BY {_ALL_QUOTED})
SELECT src_year, src_month, sum(copies) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE copies > 1) AS repeated_groups,
       sum(copies) - count(*) AS extra_rows
FROM g GROUP BY src_year, src_month
"""
DEDUP_TRIPS_SQL = "SELECT DISTINCT * FROM trip_records"


def _map_sql(cols: Sequence[str], source_floating: set[str]) -> str:
    def cond(c: str) -> str:
        q = f'"{c}"'
        return f"{q} IS NULL OR {nan_sql(q)}" if c in source_floating else f"{q} IS NULL"

    items = ", ".join(f"'{c}': count(*) FILTER (WHERE {cond(c)})" for c in cols)
    total = " + ".join(f"count(*) FILTER (WHERE {cond(c)})" for c in cols) or "0"
    return f"MAP {{{items}}}", total


_BRONZE_MAP, _BRONZE_SUM = _map_sql(
    ["tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
     "fare_amount", "total_amount"],
    _FLOATING,
)
DQ_REPORT_BRONZE_SQL = f"""
SELECT src_year, src_month, 'Bronze' AS layer, count(*) AS total_rows,
       {_BRONZE_MAP} AS null_counts,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       CAST(NULL AS BIGINT) AS negative_duration,
       count(*) FILTER (WHERE trip_distance <= 0) AS nonpositive_distance,
       CASE WHEN {_BRONZE_SUM} = 0 THEN 'PASSED' ELSE 'WARNINGS' END AS status
FROM trip_records GROUP BY src_year, src_month
"""
_SILVER_MAP, _SILVER_SUM = _map_sql(
    ["pickup_date", "pickup_year", "pickup_month", "passenger_count", "trip_distance",
     "total_amount", "trip_duration_minutes"],
    {"trip_distance", "total_amount", "trip_duration_minutes"},
)
DQ_REPORT_SILVER_SQL = CLEAN_TRIPS_CTE + f"""
SELECT src_year, src_month, 'Silver' AS layer, count(*) AS total_rows,
       {_SILVER_MAP} AS null_counts,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       count(*) FILTER (WHERE trip_duration_minutes < 0) AS negative_duration,
       count(*) FILTER (WHERE trip_distance <= 0) AS nonpositive_distance,
       CASE WHEN {_SILVER_SUM} = 0 THEN 'PASSED' ELSE 'WARNINGS' END AS status
FROM clean GROUP BY src_year, src_month
"""
_CUSTOM_MAP, _CUSTOM_SUM = _map_sql(["tip_amount", "RatecodeID"], _FLOATING)
DQ_CUSTOM_COLUMNS_SQL = f"""
SELECT count(*) AS total_rows, {_CUSTOM_MAP} AS null_counts,
       ['trip_type', 'airport_fee'] AS missing_columns,
       CASE WHEN {_CUSTOM_SUM} = 0 THEN 'PASSED' ELSE 'WARNINGS' END AS status
FROM trip_records WHERE src_year = 2025 AND src_month = 1
"""
VENDOR_QUALITY_SQL = f"""
SELECT src_year, src_month, VendorID, count(*) AS rows,
       count(*) FILTER (WHERE passenger_count IS NULL OR {nan_sql('passenger_count')}) AS missing_passengers,
       count(*) FILTER (WHERE trip_distance <= 0) AS nonpositive_distance,
       count(*) FILTER (WHERE total_amount <= 0) AS nonpositive_total,
       count(*) FILTER (WHERE payment_type = 0) AS flex_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(TRY_CAST(trunc(passenger_count) AS INTEGER) > 0
              AND trip_distance > 0 AND total_amount > 0, false)) AS DOUBLE) / count(*) AS dropped_share
FROM trip_records GROUP BY src_year, src_month, VendorID
"""
VOIDED_TRIP_PAIRS_SQL = """
WITH v AS (
  SELECT t.src_year, t.src_month,
         EXISTS (SELECT 1 FROM trip_records o
                 WHERE o.src_year = t.src_year AND o.src_month = t.src_month
                   AND o.VendorID = t.VendorID
                   AND o.tpep_pickup_datetime = t.tpep_pickup_datetime
                   AND o.tpep_dropoff_datetime = t.tpep_dropoff_datetime
                   AND o.PULocationID = t.PULocationID AND o.DOLocationID = t.DOLocationID
                   AND o.total_amount = -t.total_amount) AS matched
  FROM trip_records t WHERE t.total_amount < 0
),
m AS (SELECT src_year, src_month, count(*) FILTER (WHERE matched) AS matched_voids
      FROM v GROUP BY src_year, src_month),
s AS (SELECT src_year, src_month, count(*) FILTER (WHERE total_amount < 0) AS void_rows,
             coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0.0) AS voided_amount
      FROM trip_records GROUP BY src_year, src_month)
SELECT s.src_year, s.src_month, s.void_rows, coalesce(m.matched_voids, 0) AS matched_voids,
       s.void_rows - coalesce(m.matched_voids, 0) AS unmatched_voids, s.voided_amount
FROM s LEFT JOIN m USING (src_year, src_month)
"""
_COMPONENTS_SQL = " + ".join(
    f"coalesce({c}, 0.0)"
    for c in ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
              "improvement_surcharge", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"]
)
_SKIP_SQL = "(total_amount IS NULL OR " + " OR ".join(
    nan_sql(c)
    for c in ["total_amount", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
              "improvement_surcharge", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"]
) + ")"
_DIFF_SQL = f"abs(total_amount - ({_COMPONENTS_SQL}))"
FARE_COMPONENT_MISMATCH_SQL = f"""
SELECT src_year, src_month,
       count(*) FILTER (WHERE NOT ({_SKIP_SQL})) AS checked_rows,
       count(*) FILTER (WHERE NOT ({_SKIP_SQL}) AND {_DIFF_SQL} > 0.011) AS mismatched_rows,
       count(*) FILTER (WHERE {_SKIP_SQL}) AS skipped_rows,
       max({_DIFF_SQL}) FILTER (WHERE NOT ({_SKIP_SQL}) AND {_DIFF_SQL} > 0.011) AS max_abs_diff
FROM trip_records GROUP BY src_year, src_month
"""
SPEED_OUTLIERS_SQL = CLEAN_TRIPS_CTE + f"""
SELECT src_year, src_month, count(*) AS clean_rows,
       count(*) FILTER (WHERE trip_duration_minutes <= 0) AS nonpositive_duration,
       count(*) FILTER (WHERE trip_duration_minutes > 1440) AS too_long,
       count(*) FILTER (WHERE trip_duration_minutes > 0 AND NOT {nan_sql('trip_distance')}
                        AND trip_distance / (trip_duration_minutes / 60.0) > 80) AS too_fast
FROM clean GROUP BY src_year, src_month
"""
PAYMENT_MIX_SQL = f"""
SELECT src_year, src_month, payment_type, count(*) AS rows,
       coalesce(sum(total_amount) FILTER (WHERE NOT {nan_sql('total_amount')}), 0.0) AS total_amount,
       coalesce(sum(tip_amount) FILTER (WHERE NOT {nan_sql('tip_amount')}), 0.0) AS tip_amount,
       count(*) FILTER (WHERE total_amount < 0) AS negative_rows
FROM trip_records GROUP BY src_year, src_month, payment_type
"""
CONGESTION_FEE_TOTALS_SQL = """
SELECT src_year, src_month,
       coalesce(sum(congestion_surcharge), 0.0) AS congestion_total,
       coalesce(sum(cbd_congestion_fee), 0.0) AS cbd_total,
       count(*) FILTER (WHERE congestion_surcharge IS NULL) AS congestion_missing,
       count(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS cbd_missing
FROM trip_records GROUP BY src_year, src_month
"""
# RE2 class of Unicode white space: ASCII blanks, vertical tab, NEL and separators.
_WS = r"[\s\x0B\x{85}\pZ]"
STORE_AND_FORWARD_SHARE_SQL = f"""
WITH f AS (
  SELECT VendorID, upper(regexp_replace(store_and_fwd_flag, '^{_WS}+|{_WS}+$', '', 'g')) AS flag
  FROM trip_records
)
SELECT VendorID,
       count(*) FILTER (WHERE flag = 'Y') AS flagged,
       count(*) FILTER (WHERE flag = 'N') AS unflagged,
       count(*) FILTER (WHERE flag IS NULL) AS missing,
       count(*) FILTER (WHERE flag NOT IN ('Y', 'N')) AS other
FROM f GROUP BY VendorID
"""


def delivery_volume_change(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: raw, clean and in-period rows, and raw volume change against the previous month."""
    use_utc(spark)
    return profiles.delivery_volume_change(trip_records(spark, root))


DELIVERY_VOLUME_CHANGE_SQL = CLEAN_TRIPS_CTE + """,
r AS (SELECT src_year, src_month, count(*) AS raw_rows FROM trip_records GROUP BY ALL),
c AS (SELECT src_year, src_month, count(*) AS clean_rows,
             count(*) FILTER (WHERE pickup_year = src_year AND pickup_month = src_month) AS in_period_rows
      FROM clean GROUP BY ALL),
m AS (SELECT r.src_year, r.src_month, r.raw_rows, coalesce(c.clean_rows, 0) AS clean_rows,
             coalesce(c.in_period_rows, 0) AS in_period_rows, r.src_year * 12 + r.src_month - 1 AS idx
      FROM r LEFT JOIN c USING (src_year, src_month))
SELECT a.src_year, a.src_month, a.raw_rows, a.clean_rows, a.in_period_rows, p.raw_rows AS prev_raw_rows,
       CAST(a.raw_rows - p.raw_rows AS DOUBLE) / p.raw_rows AS raw_change,
       coalesce(abs(CAST(a.raw_rows - p.raw_rows AS DOUBLE) / p.raw_rows) > 0.25, false) AS flagged
FROM m a LEFT JOIN m p ON p.idx = a.idx - 1
"""
