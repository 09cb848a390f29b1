"""Reading a storage listing (one row per object) as lake structure.

A listing has ``object_key`` (path below the bucket), ``size_bytes`` and
``last_modified``. These helpers classify keys with column expressions,
so a listing of millions of objects is processed like any other table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY = "object_key"
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Table roots of the lake, below the bucket.
BRONZE_ROOT = "bronze/trips/"
SILVER_ROOT = "silver/trips/"
GOLD_DAILY_ROOT = "gold/trips/daily_summary/"
GOLD_HOURLY_ROOT = "gold/trips/hourly_demand/"
TABLE_ROOTS = {
    "bronze_trips": BRONZE_ROOT,
    "silver_trips": SILVER_ROOT,
    "gold_daily_summary": GOLD_DAILY_ROOT,
    "gold_hourly_demand": GOLD_HOURLY_ROOT,
}


def key() -> Column:
    return F.col(KEY)


def last_segment(k: Column | None = None) -> Column:
    k = key() if k is None else k
    return F.regexp_extract(k, r"([^/]*)$", 1)


def first_segment(k: Column | None = None) -> Column:
    k = key() if k is None else k
    return F.regexp_extract(k, r"^([^/]*)", 1)


def folder_of(k: Column | None = None) -> Column:
    """The folder holding an object, without a trailing slash ('' at the top)."""
    k = key() if k is None else k
    return F.regexp_extract(k, r"^(.*)/[^/]*$", 1)


def under_temporary(k: Column | None = None) -> Column:
    """True when a path segment starts with ``_temporary`` (uncommitted job output)."""
    k = key() if k is None else k
    return k.rlike(r"(^|/)_temporary[^/]*(/|$)")


def is_folder_placeholder(k: Column | None = None) -> Column:
    k = key() if k is None else k
    return k.endswith("/") | k.endswith("_$folder$")


def is_data_object(k: Column | None = None, skip_temporary: bool = True) -> Column:
    """A committed data file: not a folder or placeholder, not a marker or hidden file,
    and (by default) not below a ``_temporary`` folder."""
    k = key() if k is None else k
    last = last_segment(k)
    out = ~is_folder_placeholder(k) & ~last.startswith("_") & ~last.startswith(".")
    if skip_temporary:
        out = out & ~under_temporary(k)
    return out


def int_value(text: Column) -> Column:
    """A partition value as int; the default partition and non-numbers give NULL."""
    return text.try_cast("int")
