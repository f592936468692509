"""Comparison keys of text that people type."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_key(text: str | None) -> str | None:
    """The text without white space at both ends, letter case or the form of its accents.

    Equal keys mean texts that differ in nothing else: accents themselves, white
    space inside and other signs still count. Tabs and no-break spaces are white space.
    """
    if text is None:
        return None
    if text.isascii():
        return text.strip().lower()
    return unicodedata.normalize("NFC", unicodedata.normalize("NFD", text.strip()).casefold())


def text_key(text: Column | str) -> Column:
    """``typed_key`` of a text column. Spark has no Unicode normalisation, so this runs in Python, a batch at a time."""

    @F.pandas_udf("string")
    def key(texts: pd.Series) -> pd.Series:
        return texts.map(typed_key, na_action="ignore")

    return key(text)
