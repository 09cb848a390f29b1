"""Warehouse tables of the marts, replaced one month at a time.

Each mart has a typed table in a Spark catalog database, stored as Parquet
partitioned by pickup year and month, each month's rows in one file sorted
by the mart keys. Every load writes a folder of its own::

    <root>/<mart>/load=000007/pickup_year=Y/pickup_month=M/

A month is what the newest complete load that has its folder holds. Loading a
month:

1. checks that the Gold month exists, before anything is touched;
2. reads it, giving each row the month's year and month (the Gold files
   carry neither);
3. gives the month also to rows whose year and month are both NULL, which
   is how rows loaded without their period are repaired;
4. writes all of this to a new load, and completes it with one marker file:
   up to then every reader gets the old rows, afterwards the new ones;
5. switches the months' locations in the catalog to the new load.

Files of earlier loads are not removed; a query that still reads them can
finish, and storage rules can expire them. One writer per table at a time is
assumed. Each table is replaced on its own; there is no transaction across tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schema import DAILY_KEYS, DAILY_SCHEMA, HOURLY_KEYS, HOURLY_SCHEMA, Period
from tripyard.sources import fs
from tripyard.sources.lake import Lake

PARTITIONS = ["pickup_year", "pickup_month"]
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Mart name -> (schema in warehouse column order, sort keys).
MART_TABLES = {
    "daily_summary": (DAILY_SCHEMA, DAILY_KEYS),
    "hourly_demand": (HOURLY_SCHEMA, HOURLY_KEYS),
}

LOAD_SCHEMA = T.StructType(
    [
        T.StructField("mart", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_removed", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_stamped", T.LongType()),
        T.StructField("rows_after", T.LongType()),
    ]
)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def laid_out(rows: DataFrame, keys) -> DataFrame:
    """Rows distributed by month (one task writes a month) and sorted by the mart keys."""
    return rows.repartition(*PARTITIONS).sortWithinPartitions(*keys)


class Warehouse:
    """The warehouse tables of one database, stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"trip_warehouse_{uuid.uuid4().hex[:8]}"

    def table(self, mart: str) -> str:
        self._check(mart)
        return f"`{self.database}`.`{mart}`"

    def path(self, mart: str) -> str:
        self._check(mart)
        return f"{self.root}/{mart}"

    @staticmethod
    def _check(mart: str) -> None:
        if mart not in MART_TABLES:
            raise ValueError(f"unknown mart {mart!r}; expected one of {sorted(MART_TABLES)}")

    def create_tables(self) -> None:
        """Create the database and both typed tables if absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for mart, (schema, _) in MART_TABLES.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table(mart)} ({_ddl(schema)}) USING parquet "
                f"PARTITIONED BY ({', '.join(PARTITIONS)}) LOCATION '{self.path(mart)}'"
            )

    def months(self, mart: str) -> dict[str, str]:
        """The folder that holds each month, by ``pickup_year=Y/pickup_month=M``."""
        complete = {f.rsplit("/", 1)[0] for f in fs.find(self.spark, f"{self.path(mart)}/load=*/{fs.SUCCESS}")}
        folders = fs.find(self.spark, f"{self.path(mart)}/load=*/pickup_year=*/pickup_month=*")
        split = [folder.rsplit("/", 2) for folder in sorted(folders)]
        return {f"{year}/{month}": f"{load}/{year}/{month}" for load, year, month in split if load in complete}

    def refresh(self, mart: str) -> None:
        """Point the catalog's partitions to the folders that hold the months."""
        table, folders = self.table(mart), self.months(mart)
        known = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        for month, folder in folders.items():
            values = [v.split("=") for v in month.split("/")]
            spec = ", ".join(f"{name} = {'NULL' if v == DEFAULT_PARTITION else int(v)}" for name, v in values)
            change = "PARTITION ({}) SET" if month in known or month.replace(DEFAULT_PARTITION, "null") in known else "ADD PARTITION ({})"
            self.spark.sql(f"ALTER TABLE {table} {change.format(spec)} LOCATION '{folder}'")
        self.spark.catalog.refreshTable(table)

    def read(self, mart: str) -> DataFrame:
        """The table's rows in warehouse column order."""
        schema, _ = MART_TABLES[mart]
        folders = self.months(mart).values()
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.path(mart)).parquet(*folders)
        return rows.select(*schema.fieldNames())

    def _load(self, mart: str, rows: DataFrame, emptied: Sequence[str] = ()) -> None:
        """Store ``rows`` as the new content of their months, and no rows for the months ``emptied``."""
        loads = fs.find(self.spark, f"{self.path(mart)}/load=*")
        number = max((int(folder.rsplit("=", 1)[1]) for folder in loads), default=0) + 1
        folder = f"{self.path(mart)}/load={number:06d}"
        for month in emptied:
            fs.make_folder(self.spark, f"{folder}/{month}")
        # Not an overwrite: that would remove the folders of emptied months.
        rows.write.mode("append").partitionBy(*PARTITIONS).parquet(folder)
        fs.write_marker(self.spark, folder)

    def import_rows(self, mart: str, rows: DataFrame) -> None:
        """Store existing warehouse rows (for example a restored snapshot) with the table layout."""
        schema, keys = MART_TABLES[mart]
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        self._load(mart, laid_out(typed, keys))
        self.create_tables()
        self.refresh(mart)

    def replace_month(self, mart: str, period: Period, lake: Lake) -> dict:
        """Replace ``period`` in ``mart`` with the Gold month of ``lake``; returns row movements."""
        return self.replace_months(mart, [period], lake)

    def replace_months(self, mart: str, periods: Sequence[Period], lake: Lake) -> dict:
        """Replace several months in ``mart`` with one write; rows without a period join the first of them."""
        schema, keys = MART_TABLES[mart]
        folders = [lake.gold_dir(mart, p) for p in periods]
        for period, folder in zip(periods, folders):
            if not fs.exists(self.spark, folder):
                raise FileNotFoundError(f"no Gold month {period} for {mart} at {folder}")
        self.create_tables()
        current = self.read(mart)
        is_month = F.lit(False)
        for p in periods:
            is_month = is_month | ((F.col("pickup_year") == p.year) & (F.col("pickup_month") == p.month))
        no_period = F.col("pickup_year").isNull() & F.col("pickup_month").isNull()
        stats = current.agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(F.coalesce(is_month, F.lit(False))).alias("rows_removed"),
            F.count_if(no_period).alias("rows_stamped"),
        ).first()

        month_rows = self.spark.read.schema(schema).option("basePath", lake.gold_root(mart)).parquet(*folders)
        month_rows = month_rows.select(*schema.fieldNames())
        loaded = {(r["pickup_year"], r["pickup_month"]): r["count"] for r in month_rows.groupBy(*PARTITIONS).count().collect()}
        emptied = [p for p in periods if (p.year, p.month) not in loaded]
        no_longer = []
        if stats["rows_stamped"]:
            first = {"pickup_year": F.lit(periods[0].year), "pickup_month": F.lit(periods[0].month)}
            month_rows = month_rows.unionByName(current.where(no_period).withColumns(first))
            emptied = [p for p in emptied if p != periods[0]]
            no_longer = [f"pickup_year={DEFAULT_PARTITION}/pickup_month={DEFAULT_PARTITION}"]
        # A month of a mart holds at most a few hundred rows, so one task writes it, sorted.
        rows = month_rows.coalesce(1).sortWithinPartitions(*keys) if len(periods) == 1 else laid_out(month_rows, keys)
        self._load(mart, rows, no_longer + [f"pickup_year={p.year}/pickup_month={p.month}" for p in emptied])
        self.refresh(mart)
        rows_loaded = sum(loaded.values())
        return {
            "mart": mart,
            "rows_before": stats["rows_before"],
            "rows_removed": stats["rows_removed"],
            "rows_loaded": rows_loaded,
            "rows_stamped": stats["rows_stamped"],
            "rows_after": stats["rows_before"] - stats["rows_removed"] + rows_loaded,
        }

    def load_all(self, period: Period, lake: Lake, marts=("daily_summary", "hourly_demand")) -> DataFrame:
        """Replace ``period`` in each mart table, daily first; unknown names fail before any write.

        A mart that fails does not keep the next one from loading; the first
        error is raised once all were tried.
        """
        for m in marts:
            self._check(m)
        stats, errors = [], []
        for m in marts:
            try:
                stats.append(self.replace_month(m, period, lake))
            except Exception as error:
                errors.append(error)
        if errors:
            raise errors[0]
        return self.spark.createDataFrame([tuple(s[f.name] for f in LOAD_SCHEMA.fields) for s in stats], LOAD_SCHEMA)


def layout_report(spark: SparkSession, warehouse: Warehouse, marts=("daily_summary", "hourly_demand")) -> DataFrame:
    """How each warehouse month is stored: files, rows, and whether every file is in key order.

    Rows of a file are read in file order (a file of a mart month is small
    and read whole by one task); each row is compared with the one before.
    """
    reports = []
    for mart in marts:
        schema, keys = MART_TABLES[mart]
        df = warehouse.read(mart).select(
            *schema.fieldNames(),
            F.input_file_name().alias("file"),
            F.monotonically_increasing_id().alias("pos"),
        )
        key = F.struct(*[F.col(k) for k in keys])
        w = Window.partitionBy("file").orderBy("pos")
        ordered = df.withColumn("in_order", F.coalesce(F.lag(key).over(w) <= key, F.lit(True)))
        per_file = ordered.groupBy(*PARTITIONS, "file").agg(
            F.count(F.lit(1)).alias("rows"), F.bool_and("in_order").alias("sorted")
        )
        reports.append(
            per_file.groupBy(*PARTITIONS).agg(
                F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.bool_and("sorted").alias("sorted")
            ).select(F.lit(mart).alias("mart"), *PARTITIONS, "files", "rows", "sorted")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
