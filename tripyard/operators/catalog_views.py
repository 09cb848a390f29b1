"""Catalog views derived from storage listings and file schemas.

These compute what a catalog should hold (partitions with data, entries
whose data vanished, partitions not yet registered, the merged schema of
all delivered files, and schema drift between deliveries) as DataFrames.
Applying them to a live Spark catalog is done by ``tripyard.operators.catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.sources import listing as L

# Bucket under which listing keys live.
DEFAULT_BUCKET = "s3://lake-bucket-a1/"


def sync_partitions(objects: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Partitions holding data under each table root, found from the listing.

    A partition is the folder of a data object below a table root whose
    relative segments all read ``name=value``; the first two values are the
    partition's year and month as written in the path.
    """
    k = L.key()
    table = None
    rel = None
    for name, root in L.TABLE_ROOTS.items():
        hit = k.startswith(root)
        table = F.when(hit, F.lit(name)) if table is None else table.when(hit, F.lit(name))
        cut = k.substr(F.lit(len(root) + 1), F.length(k))
        rel = F.when(hit, cut) if rel is None else rel.when(hit, cut)
    data = objects.where(L.is_data_object(k)).select(
        table.alias("table_name"), L.folder_of(k).alias("folder"), L.folder_of(rel).alias("rel_folder")
    ).where(F.col("table_name").isNotNull() & (F.col("rel_folder") != ""))
    segs = F.split(F.col("rel_folder"), "/")
    named = F.forall(segs, lambda s: s.rlike(r"^[^=]+=.*$"))
    value = lambda i: F.regexp_extract(F.get(segs, i), r"^[^=]*=(.*)$", 1)
    parts = data.where(named).select(
        "table_name",
        value(0).alias("partition_year"),
        F.when(F.size(segs) > 1, value(1)).alias("partition_month"),
        F.concat(F.lit(bucket), F.col("folder"), F.lit("/")).alias("location"),
    )
    return parts.groupBy("table_name", "partition_year", "partition_month", "location").agg(
        F.count(F.lit(1)).alias("data_objects")
    )


def _relative(location, bucket: str):
    return F.when(location.startswith(bucket), location.substr(F.lit(len(bucket) + 1), F.length(location)))


def with_data_flag(entries: DataFrame, objects: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Catalog entries with ``has_data``: whether a data object lies in their location or below.

    Every data object yields all its ancestor folders, and an entry has data
    when its location is one of them. This is an equi-join, so it scales
    with the listing instead of testing every entry against every key.
    """
    k = L.key()
    segs = F.split(L.folder_of(k), "/")
    prefixes = objects.where(L.is_data_object(k) & (L.folder_of(k) != "")).select(
        F.explode(
            F.transform(F.sequence(F.lit(1), F.size(segs)), lambda n: F.concat(F.array_join(F.slice(segs, 1, n), "/"), F.lit("/")))
        ).alias("prefix")
    ).distinct()
    with_rel = entries.withColumn("prefix", _relative(F.col("location"), bucket))
    found = with_rel.join(prefixes.withColumn("_found", F.lit(True)), "prefix", "left")
    return found.select(*entries.columns, F.col("_found").isNotNull().alias("has_data"))


def stale_entries(entries: DataFrame, objects: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Catalog entries whose location holds no data object any more."""
    return with_data_flag(entries, objects, bucket).where("NOT has_data").drop("has_data")


def unregistered_partitions(found: DataFrame, entries: DataFrame) -> DataFrame:
    """Found partitions whose table and location match no catalog entry exactly."""
    keys = ["table_name", "location"]
    missing = found.join(entries.select(*keys).distinct(), keys, "left_anti")
    return missing.select(*found.columns)


def _with_period(file_cols: DataFrame) -> DataFrame:
    k = F.col("object_key")
    return file_cols.select(
        "*",
        F.regexp_extract(k, r"(?:^|/)year=(\d+)(?:/|$)", 1).try_cast("int").alias("src_year"),
        F.regexp_extract(k, r"(?:^|/)month=(\d+)(?:/|$)", 1).try_cast("int").alias("src_month"),
        F.lower(F.col("column_name")).alias("name_key"),
    )


def merge_columns(file_cols: DataFrame) -> DataFrame:
    """One merged column per lower-cased name: spellings, physical types, conflict flag,
    first period and number of files. No column is dropped."""
    fc = _with_period(file_cols)
    first = F.min(F.struct("src_year", "src_month"))
    agg = fc.groupBy("name_key").agg(
        F.array_sort(F.collect_set("column_name")).alias("spellings"),
        F.array_sort(F.collect_set("physical_type")).alias("physical_types"),
        first.alias("first"),
        F.count_distinct("object_key").alias("n_files"),
    )
    return agg.select(
        F.col("name_key").alias("column_name"),
        "spellings",
        "physical_types",
        (F.size("physical_types") > 1).alias("type_conflict"),
        F.col("first.src_year").alias("first_year"),
        F.col("first.src_month").alias("first_month"),
        "n_files",
    )


def schema_drift(file_cols: DataFrame) -> DataFrame:
    """Columns whose spelling or type differs from their first delivery, or that are new.

    The baseline of a column is its spelling and type in the earliest period
    that has it. A column absent from the earliest period overall is
    ``added`` in its first period.
    """
    fc = _with_period(file_cols).select("src_year", "src_month", "name_key", "column_name", "physical_type").distinct()
    period = F.struct("src_year", "src_month")
    # The baseline of each column: its first row by period, then spelling and type.
    per_name = Window.partitionBy("name_key")
    b = F.min(F.struct(period.alias("p"), F.col("column_name"), F.col("physical_type"))).over(per_name)
    fc = fc.withColumn("b", b).select(
        "*",
        F.col("b.p").alias("base_period"),
        F.col("b.column_name").alias("base_name"),
        F.col("b.physical_type").alias("base_type"),
    ).drop("b")
    # The earliest period overall is one scalar; fetch it and use it as a literal.
    first_row = fc.agg(F.min(period).alias("earliest")).first()
    earliest = first_row["earliest"] if first_row else None
    earliest_lit = (
        F.struct(F.lit(earliest["src_year"]).alias("src_year"), F.lit(earliest["src_month"]).alias("src_month"))
        if earliest is not None
        else F.lit(None)
    )
    j = fc.withColumn("earliest", earliest_lit)
    cur = F.struct("src_year", "src_month")
    added = (F.col("base_period") != F.col("earliest")) & (cur == F.col("base_period"))
    spelling = F.col("column_name") != F.col("base_name")
    typ = F.col("physical_type") != F.col("base_type")
    changes = F.array_compact(
        F.array(
            F.when(added, F.lit("added")),
            F.when(spelling, F.lit("spelling")),
            F.when(typ, F.lit("type")),
        )
    )
    out = j.select("src_year", "src_month", F.col("name_key").alias("column_name"), "physical_type",
                   F.explode(changes).alias("change"))
    return out.select("src_year", "src_month", "column_name", "change", "physical_type").distinct()
