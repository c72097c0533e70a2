"""Text normalization helpers for matching names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form, so a composed and a decomposed accent compare equal.

    Spark has no built-in Unicode normalization; this Arrow-batched helper is
    meant for small sets of distinct values, not for every row of a table.
    """
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def folded_name(column: Column) -> Column:
    """A name in NFC form, upper-cased: equal for case and Unicode-form variants."""
    return F.upper(nfc(column))
