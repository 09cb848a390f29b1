"""Text normalisation helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters with the Unicode White_Space property, by code point:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# Java regex: (?U) makes \s match the same White_Space characters.
_INNER_SPACE = r"(?U)\s+"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (no-break spaces included)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def squeeze_space(c: Column) -> Column:
    """Strip the ends and turn inner runs of white space into one blank."""
    return F.regexp_replace(strip_space(c), _INNER_SPACE, " ")


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark has no built-in for it); NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def tidy_name(c: Column) -> Column:
    """A display name: NFC-composed, blank runs squeezed, ends stripped."""
    return squeeze_space(nfc(c))
