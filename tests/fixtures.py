"""Small hand-written CSV feeds with known defects, and helpers to load them.

All names, dates and amounts here are made up for the tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from strata.feeds import CUSTOMERS, FEEDS, SALES, SUPPORT
from strata.sources.tables import RawTables
from strata.streaming import ingest
from strata.streaming.ingest import FeedTarget

FIRST = {
    "customers_1.csv": """customer_id,name,sex,birth_date,city,state,signup_date
1,"  Ana  ",F,1990-01-31,Recife,PE,2023-01-10
2,Bruno,M,1985-06-15,Santos,SP,2023-02-01
3," Carla ",F,2000-02-29," Santos ",SP,2023-03-05
4,,M,1970-01-01,Natal,RN,2023-04-01
5,"   ",,1995-12-01,,MG,2023-05-01
,Edu,M,1980-01-01,Recife,PE,2023-06-01
""",
    "sales_1.csv": """sale_id,customer_id,sale_date,product,quantity,amount
10,1,2024-03-03," Mouse ",1,50.00
11,1,2024-03-15,Mouse,2,100.00
12,2,2024-04-01,Screen,1,200.00
13,3,2024-04-01,Mouse,1,20.00
14,4,2024-04-02,Cable,1,10.00
15,1,2024-04-03,Adapter,0,10.00
16,1,2024-04-03,Mouse,1,-5.00
17,2,2024-04-04,,1,30.00
18,3,,Mouse,1,30.00
19,3,2024-04-05,Screen,1,70.00
""",
    "support_1.csv": """ticket_id,customer_id,channel,issue_type,resolution_minutes,satisfaction
100,1,Chat,Delivery,125,4
101,1," Chat "," Delivery ",59,
102,2,Email,Payment,-61,9
103,99,Chat,Defect,30,3
104,2,Chat,,10,2
105,,Email,Delivery,15,5
106,2,,Payment,,1
""",
}

SECOND = {
    "customers_2.csv": """customer_id,name,sex,birth_date,city,state,signup_date
1,Ana Lima,F,1990-01-31,Olinda,PE,2023-01-10
2,Bruno Reis,M,,Santos,SP,2023-02-01
""",
    "sales_2.csv": """sale_id,customer_id,sale_date,product,quantity,amount
11,1,2024-03-15,Mouse,3,150.00
12,2,2024-04-01,Screen,0,200.00
19,99,2024-04-05,Screen,1,70.00
""",
    "support_2.csv": """ticket_id,customer_id,channel,issue_type,resolution_minutes,satisfaction
100,1,Chat,Delivery,121,5
""",
}


def write_csv(folder: str, files: dict[str, str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(text)


class Loader:
    """Loads the three feeds of a landing folder into raw tables of a fresh database."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.landing = os.path.join(root, "landing")
        self.db = f"test_raw_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db} LOCATION '{root}/raw'")

    def target(self, feed) -> FeedTarget:
        return FeedTarget(table=f"{self.db}.{feed.raw_table}", root=f"{self.root}/feeds/{feed.name}")

    def load(self, feeds=FEEDS, **kwargs) -> None:
        for feed in feeds:
            ingest.load_feed(self.spark, self.landing, feed, self.target(feed), **kwargs)

    def raw(self) -> RawTables:
        t = self.spark.table
        return RawTables(
            t(self.target(CUSTOMERS).table), t(self.target(SALES).table), t(self.target(SUPPORT).table)
        )


def golden_raw(spark: SparkSession, root: str) -> RawTables:
    """The golden feeds loaded in two incremental runs (first files, then corrections)."""
    loader = Loader(spark, root)
    write_csv(loader.landing, FIRST)
    loader.load()
    write_csv(loader.landing, SECOND)
    loader.load()
    return loader.raw()
