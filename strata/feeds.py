"""The three input feeds: file routing, typed columns and keys.

Each feed arrives as CSV files with a header in one shared landing folder and is
told apart by its file name. A feed's raw table holds its typed columns plus
``source_file`` (the file's base name) and ``ingested_at`` (the load time).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Kinds of typed field and the Spark type each becomes in a raw table.
KIND_TYPES = {
    "int": IntegerType(),
    "date": DateType(),
    "money": DecimalType(10, 2),
    "text": StringType(),
}


@dataclass(frozen=True)
class Feed:
    """One CSV feed.

    ``name`` labels the feed in reports, ``file_prefix`` starts every file name
    of the feed, ``raw_table`` names the raw table it loads into and ``key``
    is the column identifying a record.
    """

    name: str
    file_prefix: str
    raw_table: str
    key: str
    columns: tuple[tuple[str, str], ...]

    @property
    def glob(self) -> str:
        """File-name glob of the stream load, e.g. ``sales*.csv`` (case-sensitive)."""
        return f"{self.file_prefix}*.csv"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def typed_columns(self) -> list[tuple[str, str]]:
        """Columns that are parsed from text (everything but plain text)."""
        return [(c, k) for c, k in self.columns if k != "text"]

    def text_schema(self) -> StructType:
        """Schema of the CSV file as read: every field as text, in header order."""
        return StructType([StructField(c, StringType(), True) for c in self.column_names])

    def raw_schema(self) -> StructType:
        """Schema of the raw table: typed fields plus lineage columns."""
        fields = [StructField(c, KIND_TYPES[k], True) for c, k in self.columns]
        fields.append(StructField("source_file", StringType(), True))
        fields.append(StructField("ingested_at", TimestampType(), True))
        return StructType(fields)


CUSTOMERS = Feed(
    name="customer",
    file_prefix="customers",
    raw_table="raw_customers",
    key="customer_id",
    columns=(
        ("customer_id", "int"),
        ("name", "text"),
        ("sex", "text"),
        ("birth_date", "date"),
        ("city", "text"),
        ("state", "text"),
        ("signup_date", "date"),
    ),
)

SALES = Feed(
    name="sale",
    file_prefix="sales",
    raw_table="raw_sales",
    key="sale_id",
    columns=(
        ("sale_id", "int"),
        ("customer_id", "int"),
        ("sale_date", "date"),
        ("product", "text"),
        ("quantity", "int"),
        ("amount", "money"),
    ),
)

SUPPORT = Feed(
    name="support",
    file_prefix="support",
    raw_table="raw_support",
    key="ticket_id",
    columns=(
        ("ticket_id", "int"),
        ("customer_id", "int"),
        ("channel", "text"),
        ("issue_type", "text"),
        ("resolution_minutes", "int"),
        ("satisfaction", "int"),
    ),
)

FEEDS = (CUSTOMERS, SALES, SUPPORT)


def feed_by_name(name: str) -> Feed:
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise KeyError(name)
