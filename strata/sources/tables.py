"""The three raw tables, read from Parquet or from the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Parquet names of the raw tables in a data folder.
RAW_CUSTOMER = "bronze_customer"
RAW_SALE = "bronze_sale"
RAW_TICKET = "bronze_ticket"
# Parquet names of the arrived CSV lines in a data folder.
LANDING_CUSTOMER = "landing_customer"
LANDING_SALE = "landing_sale"
LANDING_TICKET = "landing_ticket"


@dataclass(frozen=True)
class RawTables:
    """Raw customers, sales and support interactions as loaded, dirt included.

    Columns follow the feeds (see ``strata.feeds``) plus ``source_file`` and
    ``ingested_at``. Keys may be INT (as the CSV load types them) or BIGINT.
    """

    customers: DataFrame
    sales: DataFrame
    tickets: DataFrame


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Raw tables stored as ``<folder>/bronze_{customer,sale,ticket}.parquet``."""
    return RawTables(
        customers=read_parquet_table(spark, folder, RAW_CUSTOMER),
        sales=read_parquet_table(spark, folder, RAW_SALE),
        tickets=read_parquet_table(spark, folder, RAW_TICKET),
    )


def read_catalog_raw_tables(spark: SparkSession, customers: str, sales: str, tickets: str) -> RawTables:
    """Raw tables registered in the catalog under the given names."""
    return RawTables(spark.table(customers), spark.table(sales), spark.table(tickets))
