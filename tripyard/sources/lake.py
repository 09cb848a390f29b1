"""The lake's storage layout and its writers.

Layout below a lake root (any Hadoop file system URI)::

    bronze/trips/year=YYYY/month=MM/            raw deliveries, month padded
    bronze/landed/                              log of landed months, one file each
    silver/trips/pickup_year=Y/pickup_month=M/  cleaned in-period trips
    quarantine/trips/src_year=Y/src_month=M/    delivered rows that Silver does not take
    silver/late_trips/pickup_year=Y/pickup_month=M/delivery=YYYY-MM/
                                                trips of that month that came with another delivery
    gold/trips/<mart>/pickup_year=Y/pickup_month=M/

Months are replaced with dynamic partition overwrite: a write replaces only
the partitions it has rows for, and it stages its files until the job
commits, so a failed job leaves the old month in place. Dynamic overwrite
of zero rows changes nothing, so an emptied month is cleared explicitly.
One writer per month at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schema import (
    DAILY_KEYS,
    DAILY_SCHEMA,
    HOURLY_KEYS,
    HOURLY_SCHEMA,
    RAW_SCHEMA,
    SILVER_PARTITIONS,
    SILVER_SCHEMA,
    Period,
)
from tripyard.sources import fs

MART_SCHEMAS = {"daily_summary": DAILY_SCHEMA, "hourly_demand": HOURLY_SCHEMA}


def replace_partitions(df: DataFrame, root: str, partition_by: Iterable[str]) -> None:
    """Write ``df`` below ``root``, replacing only the partitions it has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(root)
    )


def clear_partition(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Replace a partition folder's content with no rows (one empty file keeps the schema)."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def without(schema: T.StructType, names: Iterable[str]) -> T.StructType:
    drop = set(names)
    return T.StructType([f for f in schema.fields if f.name not in drop])


def conform_raw(df: DataFrame, keep=()) -> DataFrame:
    """A delivery in the raw schema: columns matched by name ignoring case and cast to
    the raw types (NULL when not representable); columns it lacks are NULL.
    ``keep`` columns are passed through first."""
    by_lower = {c.lower(): c for c in df.columns if c not in keep}
    cols = [F.col(c) for c in keep]
    for f in RAW_SCHEMA.fields:
        src = by_lower.get(f.name.lower())
        cols.append((F.col(f"`{src}`").try_cast(f.dataType) if src else F.lit(None).cast(f.dataType)).alias(f.name))
    return df.select(*cols)


class Lake:
    """Paths and readers of one lake root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def bronze_root(self) -> str:
        return f"{self.root}/bronze/trips"

    @property
    def landed_root(self) -> str:
        return f"{self.root}/bronze/landed"

    @property
    def ledger_root(self) -> str:
        return f"{self.root}/_runs/ledger"

    @property
    def silver_root(self) -> str:
        return f"{self.root}/silver/trips"

    @property
    def quarantine_root(self) -> str:
        return f"{self.root}/quarantine/trips"

    def quarantine_dir(self, p: Period) -> str:
        return f"{self.quarantine_root}/src_year={p.year}/src_month={p.month}"

    @property
    def late_root(self) -> str:
        return f"{self.root}/silver/late_trips"

    def gold_root(self, mart: str) -> str:
        if mart not in MART_SCHEMAS:
            raise ValueError(f"unknown mart {mart!r}; expected one of {sorted(MART_SCHEMAS)}")
        return f"{self.root}/gold/trips/{mart}"

    def bronze_dir(self, p: Period) -> str:
        return f"{self.bronze_root}/year={p.year:04d}/month={p.month:02d}"

    def silver_dir(self, p: Period) -> str:
        return f"{self.silver_root}/pickup_year={p.year}/pickup_month={p.month}"

    def late_dir(self, p: Period, delivery: Period) -> str:
        return f"{self.late_root}/pickup_year={p.year}/pickup_month={p.month}/delivery={delivery}"

    def gold_dir(self, mart: str, p: Period) -> str:
        return f"{self.gold_root(mart)}/pickup_year={p.year}/pickup_month={p.month}"

    # -- readers ---------------------------------------------------------
    def read_delivery(self, p: Period) -> DataFrame:
        """One landed delivery by path: its own columns, no period columns."""
        return self.spark.read.parquet(self.bronze_dir(p))

    def delivery_schemas(self, periods) -> dict[Period, T.StructType]:
        """The columns of each landed delivery, as its files have them."""
        present = [p for p in periods if fs.exists(self.spark, self.bronze_dir(p))]
        with ThreadPoolExecutor(max_workers=16) as pool:
            return dict(zip(present, pool.map(lambda p: self.read_delivery(p).schema, present)))

    def stored_type_differences(self, periods) -> DataFrame:
        """Columns that deliveries store in different types: ``column_name, stored_type, deliveries``.

        Names are compared ignoring case, as in :meth:`read_deliveries`.
        """
        found: dict[str, dict[str, list[str]]] = {}
        for p, schema in self.delivery_schemas(periods).items():
            for f in schema:
                found.setdefault(f.name.lower(), {}).setdefault(f.dataType.simpleString(), []).append(str(p))
        rows = [(c, kind, months) for c, types in found.items() if len(types) > 1 for kind, months in types.items()]
        return self.spark.createDataFrame(rows, "column_name string, stored_type string, deliveries array<string>")

    def read_deliveries(self, periods) -> DataFrame:
        """Several landed deliveries with their period, in the raw schema.

        Deliveries drift: a column's physical type or spelling changes and
        new columns appear. The file schema of each month is read (in
        parallel threads, it is driver-side footer work), months with equal
        schemas are read together, and each group is conformed to the raw
        schema before the groups are unioned.
        """
        schemas = self.delivery_schemas(periods)
        if not schemas:
            return self.spark.createDataFrame([], T.StructType(
                [T.StructField("src_year", T.IntegerType()), T.StructField("src_month", T.IntegerType())]
                + RAW_SCHEMA.fields
            ))
        groups: dict[str, tuple[T.StructType, list]] = {}
        for p, schema in schemas.items():
            groups.setdefault(schema.json(), (schema, []))[1].append(p)
        frames = []
        for schema, months in groups.values():
            with_period = T.StructType(
                schema.fields + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
            )
            df = (
                self.spark.read.schema(with_period)
                .option("basePath", self.bronze_root)
                .parquet(*[self.bronze_dir(p) for p in months])
            )
            frames.append(
                conform_raw(df, keep=["year", "month"]).select(
                    F.col("year").alias("src_year"), F.col("month").alias("src_month"), *RAW_SCHEMA.fieldNames()
                )
            )
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def _read_trips(self, root: str, folders: list[str]) -> DataFrame | None:
        """Trips below ``root``, listing only those of ``folders`` that exist; None if none does."""
        found = [f for f in folders if fs.exists(self.spark, f)]
        if not found:
            return None
        df = self.spark.read.schema(SILVER_SCHEMA).option("basePath", root).parquet(*found)
        return df.select(*SILVER_SCHEMA.fieldNames())

    def _both(self, own: DataFrame | None, late: DataFrame | None) -> DataFrame:
        if own is None and late is None:
            return self.spark.createDataFrame([], SILVER_SCHEMA)
        return own.unionByName(late) if own and late else own or late

    def read_silver(self) -> DataFrame:
        """All of Silver, late trips included; filters on the partition columns prune folders."""
        return self._both(*(self._read_trips(root, [root]) for root in (self.silver_root, self.late_root)))

    def read_silver_month(self, p: Period) -> DataFrame:
        """One stored Silver month, late trips included, listing only that month's folders."""
        return self.read_silver_months([p])

    def read_silver_months(self, periods) -> DataFrame:
        """Several stored Silver months, late trips included, listing only their folders."""
        periods = list(periods)
        late = [f"{self.late_root}/pickup_year={p.year}/pickup_month={p.month}" for p in periods]
        return self._both(
            self._read_trips(self.silver_root, [self.silver_dir(p) for p in periods]), self._read_trips(self.late_root, late)
        )

    def read_own_silver(self, periods) -> DataFrame:
        """Several stored Silver months without the trips that other deliveries have brought for them."""
        return self._both(self._read_trips(self.silver_root, [self.silver_dir(p) for p in periods]), None)

    def read_silver_slices(self, delivery: Period, months) -> DataFrame:
        """What one delivery has brought to each of ``months``."""
        own = self.read_own_silver([delivery]) if delivery in months else None
        return self._both(own, self._read_trips(self.late_root, [self.late_dir(p, delivery) for p in months]))

    def read_gold(self, mart: str) -> DataFrame:
        return self.spark.read.schema(MART_SCHEMAS[mart]).parquet(self.gold_root(mart))

    def read_gold_month(self, mart: str, p: Period) -> DataFrame:
        schema = MART_SCHEMAS[mart]
        if not fs.exists(self.spark, self.gold_dir(mart, p)):
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.gold_root(mart))
            .parquet(self.gold_dir(mart, p))
            .select(*schema.fieldNames())
        )

    # -- writers ---------------------------------------------------------
    def log_landed(self, periods: Iterable[Period]) -> None:
        """Tell the streams that follow this lake that the months' Bronze files are complete."""
        months = self.spark.createDataFrame([(p.year, p.month) for p in periods], "year int, month int")
        months.coalesce(1).write.mode("append").option("maxRecordsPerFile", 1).json(self.landed_root)

    def read_landed(self) -> set[Period]:
        """The months that the log of landed months has."""
        if not fs.exists(self.spark, self.landed_root):
            return set()
        months = self.spark.read.schema("year int, month int").json(self.landed_root).distinct()
        return {Period(r["year"], r["month"]) for r in months.collect()}

    def write_silver(self, in_period: DataFrame) -> None:
        replace_partitions(in_period, self.silver_root, SILVER_PARTITIONS)

    def write_late(self, trips: DataFrame, delivery: Period) -> None:
        """Store trips that a delivery has brought for other months, next to what these months have."""
        named = trips.withColumn("delivery", F.lit(str(delivery)))
        replace_partitions(named, self.late_root, [*SILVER_PARTITIONS, "delivery"])

    def clear_late(self, p: Period, delivery: Period) -> None:
        clear_partition(self.spark, self.late_dir(p, delivery), without(SILVER_SCHEMA, SILVER_PARTITIONS))

    def clear_silver_month(self, p: Period) -> None:
        clear_partition(self.spark, self.silver_dir(p), without(SILVER_SCHEMA, SILVER_PARTITIONS))

    def write_gold(self, mart: str, rows: DataFrame) -> None:
        """Write mart rows, one sorted file per month (a month holds at most 168 rows)."""
        keys = DAILY_KEYS if mart == "daily_summary" else HOURLY_KEYS
        laid_out = rows.repartition(*SILVER_PARTITIONS).sortWithinPartitions(*keys)
        replace_partitions(laid_out, self.gold_root(mart), SILVER_PARTITIONS)

    def clear_gold_month(self, mart: str, p: Period) -> None:
        clear_partition(self.spark, self.gold_dir(mart, p), without(MART_SCHEMAS[mart], SILVER_PARTITIONS))
