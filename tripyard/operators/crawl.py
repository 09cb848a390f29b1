"""A stored catalog of the lake's partitions that follows what storage holds.

The catalog is a table of a Spark database, with one row for each partition of
the lake's tables and its status. A crawl compares it with a storage listing:

* ``added``: found in storage for the first time;
* ``kept``: still has data, or has data again;
* ``deprecated``: its data is gone. The entry stays.

A crawl writes the new state to a folder of its own and then points the table
there, so readers see the state before or after it, never a part.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.catalog import LAYER_TABLES, add_new_columns, common_type, create_layer_tables, widen_columns
from tripyard.operators.catalog_views import DEFAULT_BUCKET, sync_partitions, unregistered_partitions, with_data_flag

ENTRY = ["table_name", "partition_year", "partition_month", "location"]
ADDED, KEPT, DEPRECATED = "added", "kept", "deprecated"

# Physical column types of Parquet files and how Spark reads them.
PHYSICAL_TYPES = {
    "int32": T.IntegerType(),
    "int64": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "bool": T.BooleanType(),
    "string": T.StringType(),
    "large_string": T.StringType(),
    "date32[day]": T.DateType(),
    "timestamp[ms]": T.TimestampNTZType(),
    "timestamp[us]": T.TimestampNTZType(),
    "timestamp[ns]": T.TimestampNTZType(),
}


def delivered_columns(file_columns: DataFrame) -> T.StructType:
    """Every column that any file has, in order of appearance, in a type that holds the values of all files.

    Names are matched ignoring case and spelt as in the first file. Columns of
    types without a common one are read as text.
    """
    by_file = F.struct("object_key", "column_index")
    rows = (
        file_columns.groupBy(F.lower("column_name").alias("key"))
        .agg(
            F.min_by("column_name", by_file).alias("name"),
            F.min(by_file).alias("first"),
            F.array_sort(F.collect_set("physical_type")).alias("types"),
        )
        .orderBy("first")
        .collect()
    )
    fields = []
    for row in rows:
        kinds = [PHYSICAL_TYPES.get(t, T.StringType()) for t in row["types"]]
        shared = kinds[0]
        for kind in kinds[1:]:
            shared = shared and common_type(shared, kind)
        fields.append(T.StructField(row["name"], shared or T.StringType()))
    return T.StructType(fields)


class PartitionCatalog:
    """The stored partition entries of one database, kept below ``folder``."""

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark = spark
        self.database = database
        self.folder = folder.rstrip("/")
        self.table = f"`{database}`.`partition_entries`"

    def entries(self) -> DataFrame:
        """All entries with their ``status``."""
        return self.spark.table(self.table)

    def store(self, entries: DataFrame) -> None:
        """Make ``entries`` the catalog's state."""
        version = f"{self.folder}/entries-{uuid.uuid4().hex[:12]}"
        entries.select(*ENTRY, "status").write.parquet(version)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        if self.spark.catalog.tableExists(self.table):
            self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{version}'")
        else:
            columns = ", ".join(f"{c} string" for c in [*ENTRY, "status"])
            self.spark.sql(f"CREATE TABLE {self.table} ({columns}) USING parquet LOCATION '{version}'")
        self.spark.catalog.refreshTable(self.table)

    def crawl(self, objects: DataFrame, file_columns: DataFrame | None = None, bucket: str = DEFAULT_BUCKET) -> None:
        """Bring entries, and the columns of ``bronze_trips``, in line with storage.

        ``objects`` lists the lake's storage below ``bucket`` and
        ``file_columns`` the columns of its delivered files. Running it again
        over the same storage only turns ``added`` into ``kept``.
        """
        known = with_data_flag(self.entries().select(*ENTRY), objects, bucket)
        known = known.select(*ENTRY, F.when(F.col("has_data"), KEPT).otherwise(DEPRECATED).alias("status"))
        found = unregistered_partitions(sync_partitions(objects, bucket), known)
        self.store(known.unionByName(found.select(*ENTRY, F.lit(ADDED).alias("status"))))
        create_layer_tables(self.spark, self.database, bucket)
        if file_columns is not None:
            self.gain_columns(delivered_columns(file_columns))

    def gain_columns(self, delivered: T.StructType) -> None:
        """Add new columns to ``bronze_trips`` and widen those whose later values need it; none is dropped."""
        table = f"`{self.database}`.`{LAYER_TABLES[0].name}`"
        own = {f.name.lower(): f.dataType for f in self.spark.table(table).schema}
        wider = {c: common_type(own[c], f.dataType) or own[c] for f in delivered if (c := f.name.lower()) in own}
        if any(own[c] != t for c, t in wider.items()):
            widen_columns(self.spark, table, wider)
        add_new_columns(self.spark, table, T.StructType([f for f in delivered if f.name.lower() not in own]))
