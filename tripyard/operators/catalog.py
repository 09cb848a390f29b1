"""Registering the lake's layers as partitioned tables of a Spark catalog database.

Tables are external Parquet tables over the layer folders. Registration is
idempotent: tables are created if absent and their partitions recovered
from storage, so a re-run updates rather than duplicates. Partitions whose
data has vanished stay in the catalog and are recorded as deprecated in a
table property, and columns that appear in later deliveries are added to
the table schema. Months delivered with other column types are served from
a copy in the table's types.
"""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.casts import cast_column
from tripyard.schema import DAILY_SCHEMA, HOURLY_SCHEMA, RAW_SCHEMA, SILVER_SCHEMA, Period
from tripyard.sources import fs
from tripyard.sources.listing import TABLE_ROOTS

DEPRECATED_PROPERTY = "tripyard.deprecated_partitions"
#: Columns with values of a type that the table cannot hold, with that type.
CONFLICTS_PROPERTY = "tripyard.type_conflicts"


@dataclass(frozen=True)
class LayerTable:
    name: str
    prefix: str
    schema: T.StructType
    partitions: tuple[tuple[str, T.DataType], ...]


_INT = T.IntegerType()
_STR = T.StringType()
LAYER_TABLES = [
    # Bronze month folders are zero-padded, so their values stay text.
    LayerTable("bronze_trips", TABLE_ROOTS["bronze_trips"], RAW_SCHEMA, (("year", _STR), ("month", _STR))),
    LayerTable("silver_trips", TABLE_ROOTS["silver_trips"], SILVER_SCHEMA, (("pickup_year", _INT), ("pickup_month", _INT))),
    LayerTable("gold_daily_summary", TABLE_ROOTS["gold_daily_summary"], DAILY_SCHEMA, (("pickup_year", _INT), ("pickup_month", _INT))),
    LayerTable("gold_hourly_demand", TABLE_ROOTS["gold_hourly_demand"], HOURLY_SCHEMA, (("pickup_year", _INT), ("pickup_month", _INT))),
]

REGISTRATION_SCHEMA = T.StructType(
    [
        T.StructField("database_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("partition_columns", T.ArrayType(T.StringType())),
        T.StructField("partitions", T.LongType()),
    ]
)


def _columns_ddl(t: LayerTable) -> str:
    part_names = {n for n, _ in t.partitions}
    cols = [f for f in t.schema.fields if f.name not in part_names]
    cols_ddl = [f"`{f.name}` {f.dataType.simpleString()}" for f in cols]
    cols_ddl += [f"`{n}` {d.simpleString()}" for n, d in t.partitions]
    return ", ".join(cols_ddl)


def create_layer_tables(spark: SparkSession, database: str, bucket_root: str) -> list[tuple[LayerTable, str]]:
    """Create the database and the four layer tables if absent; returns (table, location)."""
    root = bucket_root.rstrip("/") + "/"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    out = []
    for t in LAYER_TABLES:
        location = root + t.prefix
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{t.name}` ({_columns_ddl(t)}) USING parquet "
            f"PARTITIONED BY ({', '.join(n for n, _ in t.partitions)}) LOCATION '{location}'"
        )
        out.append((t, location))
    return out


def registration_report(
    spark: SparkSession, database: str, tables: list[tuple[LayerTable, str]], partition_counts: dict[str, int]
) -> DataFrame:
    rows = [
        (database, t.name, loc, [n for n, _ in t.partitions], int(partition_counts.get(t.name, 0)))
        for t, loc in tables
    ]
    return spark.createDataFrame(rows, REGISTRATION_SCHEMA)


def register_layers(spark: SparkSession, database: str, lake_root: str) -> DataFrame:
    """Register the four layers of a lake on reachable storage, with their partitions.

    Partitions are recovered from the folders in storage, columns that are new
    in the data are added, and partitions without data are marked on the table
    but stay; the mark goes once data returns.
    """
    tables = create_layer_tables(spark, database, lake_root)
    counts = {}
    for t, location in tables:
        name = f"`{database}`.`{t.name}`"
        if not fs.exists(spark, location):
            counts[t.name] = 0
            continue
        spark.catalog.recoverPartitions(name)
        specs = [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
        stale = stale_partition_specs(spark, name)
        folders = {s: f"{location.rstrip('/')}/{s}" for s in specs if s not in stale}
        settle_types(spark, name, folders, f"{lake_root.rstrip('/')}/typed/{t.name}")
        deprecate_partitions(spark, name, stale)
        spark.catalog.refreshTable(name)
        counts[t.name] = len(specs)
    return registration_report(spark, database, tables, counts)


def common_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The type that holds the numbers of both, or None if there is none."""
    order = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()]
    if a == b:
        return a
    if a not in order or b not in order:
        return None
    wider = max(a, b, key=order.index)
    return T.DoubleType() if wider == T.FloatType() and T.LongType() in (a, b) else wider


def widen_columns(spark: SparkSession, table: str, types: dict[str, T.DataType]) -> None:
    """Give columns of an external table wider types (by lower-case name).

    Spark cannot change a column's type in place, so the table is defined anew
    over the same files, with all its partitions; it is missing for that moment.
    """
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if about["Type"] != "EXTERNAL":
        raise ValueError(f"{table} keeps its own files, which defining it anew would remove")
    by = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    columns = ", ".join(f"`{f.name}` {types.get(f.name.lower(), f.dataType).simpleString()}" for f in spark.table(table).schema)
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    places = {p: _location(spark, table, p) for p in parts}
    deprecated = _listed(spark, table, DEPRECATED_PROPERTY)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(by)}) LOCATION '{about['Location']}'")
    if parts:
        added = (f"PARTITION ({_partition_values(p)}) LOCATION '{place}'" for p, place in places.items())
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    deprecate_partitions(spark, table, deprecated)


def _location(spark: SparkSession, table: str, spec: str) -> str:
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({_partition_values(spec)})")
    return about.where("col_name = 'Location'").first()["data_type"]


def _partition_values(spec: str) -> str:
    return ", ".join("`{}` = '{}'".format(*part.split("=", 1)) for part in spec.split("/"))


def register_month(spark: SparkSession, database: str, lake_root: str, period: Period) -> None:
    """Register one month's partitions in all layers.

    Other months are looked at only if this one widens a column, since their
    files then have another type than the table.
    """
    values = {"year": f"{period.year:04d}", "month": f"{period.month:02d}", "pickup_year": period.year, "pickup_month": period.month}
    for t, location in create_layer_tables(spark, database, lake_root):
        name = f"`{database}`.`{t.name}`"
        spec = "/".join(f"{c}={values[c]}" for c, _ in t.partitions)
        folder = f"{location.rstrip('/')}/{spec}"
        if fs.has_data_files(spark, folder):
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({_partition_values(spec)})")
            before = dict(spark.table(name).dtypes)
            settle_types(spark, name, {spec: folder}, f"{lake_root.rstrip('/')}/typed/{t.name}")
            if any(before.get(c, kind) != kind for c, kind in spark.table(name).dtypes):
                register_layers(spark, database, lake_root)
            deprecate_partitions(spark, name, [s for s in _listed(spark, name, DEPRECATED_PROPERTY) if s != spec])
            spark.catalog.refreshTable(name)


def _listed(spark: SparkSession, table: str, name: str) -> list[str]:
    """The entries of a table property that holds a list."""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return [entry for entry in found.get(name, "").split(",") if entry]


def settle_types(spark: SparkSession, table: str, folders: dict[str, str], copies: str) -> None:
    """Make every partition of ``table`` readable, whatever types its files have.

    ``folders`` gives the folder of each partition (``a=1/b=2``). Columns that
    any of them has beyond the table's are added, in a type that holds the
    numbers of all partitions, and columns of the table are widened where they
    do not. Other differences, such as text in a column of numbers, are listed
    in the table's property ``tripyard.type_conflicts``.

    Parquet files cannot be read as just any other type, so a partition whose
    types differ from the table's is cast into a folder below ``copies``, which
    then serves the table; only values named as a conflict can become NULL
    there. The delivered files stay as they are, and a copy is written again
    only when they or the table's types change.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        schemas = dict(zip(folders, pool.map(lambda f: spark.read.parquet(f).schema, folders.values())))
    own = {f.name.lower(): f.dataType for f in spark.table(table).schema}
    known = set(_listed(spark, table, CONFLICTS_PROPERTY)) if len(folders) == 1 else set()
    types, names, conflicts = dict(own), {}, known
    for field in (f for spec in sorted(schemas) for f in schemas[spec]):
        key = field.name.lower()
        names.setdefault(key, field.name)
        wider = common_type(types.get(key, field.dataType), field.dataType)
        if wider is None:
            conflicts.add(f"{key} {field.dataType.simpleString()}")
        else:
            types[key] = wider
    if any(types[c] != own[c] for c in own):
        widen_columns(spark, table, types)
    add_new_columns(spark, table, T.StructType([T.StructField(names[c], t) for c, t in types.items() if c not in own]))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{CONFLICTS_PROPERTY}' = '{','.join(sorted(conflicts))}')")

    for spec, schema in schemas.items():
        drifted = [f.name for f in schema if f.dataType != types[f.name.lower()]]
        serving = folders[spec]
        if drifted:
            rows = spark.read.parquet(serving)
            wanted = [f"{c} {types[c.lower()].simpleString()}" for c in drifted]
            files = zlib.crc32(" ".join(sorted(rows.inputFiles()) + wanted).encode())
            tries = (f"{copies}/{spec}/{files:08x}-{k}" for k in count())
            # A copy without a marker was broken off; the next one gets a folder of its own.
            serving = next(c for c in tries if fs.has_marker(spark, c) or not fs.exists(spark, c))
            if not fs.exists(spark, serving):
                cast = {c: cast_column(F.col(f"`{c}`"), types[c.lower()]) for c in drifted}
                rows.withColumns(cast).write.parquet(serving)
        elif not fs.exists(spark, f"{copies}/{spec}"):
            continue
        spark.sql(f"ALTER TABLE {table} PARTITION ({_partition_values(spec)}) SET LOCATION '{serving}'")


def deprecate_partitions(spark: SparkSession, table: str, stale_specs: list[str]) -> None:
    """Record exactly these partition specs (``a=1/b=2``) as stale on the table instead of dropping them."""
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{DEPRECATED_PROPERTY}' = '{','.join(sorted(stale_specs))}')")


def stale_partition_specs(spark: SparkSession, table: str) -> list[str]:
    """Registered partitions of ``table`` whose folder holds no data file any more."""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").first()
    base = location.data_type.rstrip("/") if location else None
    specs = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return [s for s in specs if base and not fs.has_data_files(spark, f"{base}/{s}")]


def add_new_columns(spark: SparkSession, table: str, data_schema: T.StructType) -> list[str]:
    """Add columns present in ``data_schema`` but not in the table; never drop or widen.

    A column whose type differs from the table's raises ``TypeError``.
    """
    existing = {f.name.lower(): f for f in spark.table(table).schema.fields}
    added = []
    for f in data_schema.fields:
        cur = existing.get(f.name.lower())
        if cur is None:
            added.append(f"`{f.name}` {f.dataType.simpleString()}")
        elif cur.dataType != f.dataType:
            raise TypeError(f"column {f.name}: table has {cur.dataType.simpleString()}, data has {f.dataType.simpleString()}")
    if added:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")
    return [a.split("`")[1] for a in added]
