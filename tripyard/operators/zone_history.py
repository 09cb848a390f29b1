"""Every version of each taxi zone, kept as new editions of the zone lookup arrive.

The history is a stored table of changes, one partition an edition: a row for
each zone that the edition adds, alters or leaves out. Editions only add to it,
so old versions stay as they are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.clean import in_period_trips
from tripyard.sources import fs
from tripyard.sources.lake import clear_partition, replace_partitions, without

DETAILS = ["Borough", "Zone", "service_zone"]
CHANGES = T.StructType(
    [T.StructField("LocationID", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in DETAILS]
    + [T.StructField("listed", T.BooleanType()), T.StructField("edition", T.DateType())]
)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The stored changes; none if no edition has been taken in yet."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(path)


def take_edition(zones: DataFrame, edition: date, path: str) -> None:
    """Add what an edition of the zone lookup changes to the history at ``path``.

    The latest edition can be taken in again, corrected or not: it replaces its own
    changes only. An edition older than the latest raises ``ValueError``. Where an
    edition has several rows for a zone, the first in the order of their details counts.
    """
    spark = zones.sparkSession
    history = read_changes(spark, path)
    latest = history.agg(F.max("edition")).first()[0]
    if latest and latest > edition:
        raise ValueError(f"the history already has the edition of {latest}, which is newer than {edition}")
    state = lambda listed: F.struct(*DETAILS, listed.alias("listed"))
    absent = F.struct(*[F.lit(None).cast("string").alias(c) for c in DETAILS], F.lit(False).alias("listed"))
    new = zones.groupBy(F.col("LocationID").cast("long").alias("LocationID")).agg(F.min(state(F.lit(True))).alias("new"))
    old = history.where(F.col("edition") < F.lit(edition)).groupBy("LocationID")
    old = old.agg(F.max_by(state(F.col("listed")), "edition").alias("old"))
    both = new.join(old, "LocationID", "full").withColumns({c: F.coalesce(c, absent) for c in ("new", "old")})
    changes = both.where(~F.col("new").eqNullSafe(F.col("old"))).select("LocationID", "new.*", F.lit(edition).alias("edition"))
    if latest == edition and changes.isEmpty():
        clear_partition(spark, f"{path}/edition={edition}", without(CHANGES, ["edition"]))
    else:
        replace_partitions(changes.coalesce(1), path, ["edition"])


def zone_versions(changes: DataFrame) -> DataFrame:
    """One row per version of a zone, valid from ``valid_from`` to before ``valid_to`` (NULL: still valid)."""
    until = F.lead("edition").over(Window.partitionBy("LocationID").orderBy("edition"))
    versions = changes.withColumn("valid_to", until).where("listed")
    return versions.select("LocationID", *DETAILS, F.col("edition").alias("valid_from"), "valid_to")


def trips_by_version(versions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Versions with the number of trips picked up in the zone while each was valid.

    Trips are counted per zone and date before they meet the versions.
    """
    trips = in_period_trips(deliveries).groupBy("PULocationID", "pickup_date").agg(F.count("*").alias("trips"))
    valid = (F.col("pickup_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("pickup_date") < F.col("valid_to")))
    found = versions.join(trips, (F.col("LocationID") == F.col("PULocationID")) & valid, "left")
    return found.groupBy(*versions.columns).agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"))
