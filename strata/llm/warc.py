"""Write captures to WARC archives, read them back and merge their indexes.

An archive is written by Spark's text writer, one record a row, so it lands in
any store Spark can write to, and a failed task leaves nothing behind. Records
are sorted within an archive; its index is therefore a sorted run. The runs are
merged, range by range of the key, into one history ordered by URL and time.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.merge import merge_runs
from strata.llm.urls import sort_key

RECORD_END = "\r\n\r\n"
INDEX = (
    "archive string, url string, captured_at timestamp, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long"
)
INDEX_COLUMNS = [part.split()[0] for part in INDEX.split(", ")]


def with_revisits(captures: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Captures with ``payload``, its size and SHA-1 digest, and ``refers_to`` for repeated payloads.

    Of equal payloads of at least ``least_bytes`` bytes the one with the largest
    ``page_id`` is stored; the others refer to it. A null ``html`` is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    sized = captures.select(
        "page_id",
        "url",
        "captured_at",
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
    )
    stored = (
        sized.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers_to = F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    return sized.join(stored, ["payload_digest", "payload_bytes"], "left").withColumn("refers_to", refers_to).drop("stored")


def _lines(*headers: tuple[str, Column]) -> Column:
    """Header lines; a header without a value is left out."""
    return F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in headers))


def _record(url: Column) -> Column:
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines(
            ("Content-Type", F.lit("text/html; charset=utf-8")),
            ("Content-Length", F.col("payload_bytes").cast("string")),
        ),
        F.lit(RECORD_END),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    name = lambda page: F.concat(F.lit("<urn:capture:"), page.cast("string"), F.lit(">"))
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _lines(
            ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
            ("WARC-Record-ID", name(F.col("page_id"))),
            ("WARC-Date", F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            ("WARC-Target-URI", F.regexp_replace(url, r"\s", "%20")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
            ("WARC-Refers-To", F.when(revisit, name(F.col("refers_to")))),
            ("WARC-Profile", F.when(revisit, profile)),
            ("Content-Type", F.lit("application/http;msgtype=response")),
            ("Content-Length", F.octet_length(block).cast("string")),
        ),
        F.lit(RECORD_END),
        block,
    )


def write_archives(captures: DataFrame, folder: str, least_bytes: int = 1000, most_records: int = 50_000) -> None:
    """Write one WARC record per capture into gzip archives in a new folder.

    ``captures`` has ``page_id`` (unique), ``url``, ``html`` and ``captured_at``;
    other columns are ignored. Archives hold up to ``most_records`` records,
    sorted by URL key and time. An empty table gives no records.
    """
    records = with_revisits(captures, least_bytes)
    (
        records.sortWithinPartitions(sort_key(F.col("url")), "captured_at", "page_id")
        .select(_record(F.col("url")).alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", most_records)
        .text(folder)
    )


def _headers(stream: BinaryIO) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(": ")
        found[name.lower()] = value
    return found


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of an uncompressed archive."""
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {first[:40]!r}")
        warc = _headers(stream)
        block = io.BytesIO(stream.read(int(warc["content-length"])))
        stream.read(len(RECORD_END))
        block.readline()
        yield warc, _headers(block), block.read()


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number = lambda name: int(name.rpartition(":")[2].rstrip(">"))
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = []
            for warc, http, payload in read_records(gzip.open(io.BytesIO(content))):
                revisit = warc["warc-type"] == "revisit"
                digest = warc["warc-payload-digest"].removeprefix("sha1:")
                size = int(http["content-length"])
                if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                    raise ValueError(f"damaged record {warc['warc-record-id']} in {path}")
                rows.append(
                    (
                        path, warc.get("warc-target-uri"), pd.Timestamp(warc["warc-date"]), number(warc["warc-record-id"]),
                        size, digest, warc["warc-type"], number(warc["warc-refers-to"]) if revisit else None,
                    )
                )
            yield pd.DataFrame(rows, columns=INDEX_COLUMNS).astype({"refers_to": "Int64"})


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted runs of one key range as a single ordered run."""
    runs: dict[str, list[tuple]] = {}
    columns = None
    for batch in batches:
        columns = batch.columns
        for row in batch.itertuples(index=False, name=None):
            runs.setdefault(row[columns.get_loc("archive")], []).append(row)
    if columns is None:
        return
    at = [columns.get_loc(name) for name in ("url_key", "captured_at", "page_id")]
    ordered = merge_runs(list(runs.values()), key=lambda row: tuple(row[i] for i in at))
    yield pd.DataFrame(ordered, columns=columns).astype({"refers_to": "Int64"})


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """Index of all archives in a folder, ordered by URL key, capture time and page id.

    Every stored payload is checked against its size and digest; a damaged
    record raises an error. ``payload_bytes`` and ``payload_digest`` of a
    revisit are those of the payload it refers to.
    """
    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    index = archives.mapInPandas(_index, INDEX).withColumn("url_key", F.coalesce(sort_key(F.col("url")), F.lit("")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["url_key", "captured_at", "page_id"]
    return (
        index.repartitionByRange(parts, *order)
        .sortWithinPartitions("archive", *order)
        .mapInPandas(_merged, f"{INDEX}, url_key string")
    )
