"""Label and name normalisation as column expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settlement kinds that may prefix a locality name, longest first so the
# longest one that matches is the one removed.  Spelled with е, because ё
# has already been replaced when the prefix is removed.
SETTLEMENT_KINDS = [
    "поселок городского типа",
    "садовое товарищество",
    "коттеджный поселок",
    "городской поселок",
    "поселок",
    "деревня",
    "село",
]


def label(col: str | Column) -> Column:
    """Trim and lower-case a categorical label; blank becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.lower(F.trim(c)), F.lit(""))


def clean_category(col: str | Column, missing: str = "unknown") -> Column:
    """Trim and lower-case a category; NULL or blank becomes ``missing``."""
    return F.coalesce(label(col), F.lit(missing))


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC composition, e.g. 'е' + combining diaeresis -> 'ё'.

    Spark has no built-in normaliser; this Arrow-batched helper is cheap
    because almost every value is already composed and returned as is.
    """

    def one(v):
        if v is None or v.isascii() or unicodedata.is_normalized("NFC", v):
            return v
        return unicodedata.normalize("NFC", v)

    return values.map(one)


def locality(col: str | Column) -> Column:
    """Normalised locality name.

    NFC, ё to е, lower case, trimmed, inner whitespace collapsed, one
    leading settlement kind removed, blank to NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.lower(nfc(c))
    s = F.translate(s, "ё", "е")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    kinds = "|".join(SETTLEMENT_KINDS)
    s = F.regexp_replace(s, f"^({kinds}) ", "")
    return F.nullif(s, F.lit(""))
