"""Parts of URLs as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/?([^?#]*)"


def host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and closing dot; empty if it has none."""
    return F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))


def path(url: Column) -> Column:
    """Path of a URL without its first slash, query and fragment."""
    return F.regexp_extract(url, _PATH, 1)


def sort_key(url: Column) -> Column:
    """Key that sorts captures by site: the host's labels from the last to the first, then the rest of the URL."""
    labels = F.concat_ws(",", F.reverse(F.split(host(url), r"\.")))
    return F.concat(labels, F.lit(")/"), F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/?", ""))
