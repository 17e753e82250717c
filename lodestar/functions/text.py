"""Normalisation of free-text place names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalize_place(col: Column) -> Column:
    """Trimmed, NFC-composed, lower-case text; NULL stays NULL.

    Spark has no Unicode normalisation function, so composition runs in an
    Arrow-batched pandas UDF; trimming and case folding stay in the JVM.
    Values that are pure ASCII need no composition and go to the UDF as NULL.
    """
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    ascii_only = trimmed.rlike(r"^[\x00-\x7F]*$")
    return F.lower(F.when(ascii_only, trimmed).otherwise(_nfc(F.when(~ascii_only, trimmed))))
