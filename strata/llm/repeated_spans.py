"""Remove passages that occur more than once in a corpus, byte for byte.

Positions are ranked by the string that starts there, at growing lengths, and
drop out as soon as their string is unique, until the threshold is reached.
Not every position needs a rank of its own: of the positions in any window of
the threshold's length one, the anchor, is chosen by content alone, so equal
windows choose the same one wherever they stand.

1. Anchors are ranked by the half window that starts there. Most are unique.
2. The others are ranked by their surroundings: all bytes that a window around
   them can reach. Where these repeat, every such window does.
3. What is left lies where a repeated passage begins or ends. There the single
   windows are ranked, among the surroundings of one anchor string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import block_pairs, slices
from strata.llm.rolling import WindowHasher, window_minima
from strata.storage import new_work_area

#: Surroundings are ranked in bins of about this many rows; a bin that one string fills is cut into blocks.
BIN_ROWS = 1024
BLOCK_ROWS = 4096
SPANS = "array<struct<start: int, end: int>>"


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _reach(places: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of what the windows around each anchor can cover."""
    return np.maximum(places - (least - least // 2), 0), np.minimum(places + least, size)


def _anchors(least: int):
    half = least // 2

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hasher = WindowHasher(_bytes(text))
                if hasher.size < least:
                    continue
                strings = hasher.every(half)
                places = window_minima(strings, least - half + 1)
                start, end = _reach(places, hasher.size, least)
                around = hasher.at(start, end) + (places - start).astype(np.uint64)
                found.append(
                    pd.DataFrame(
                        {
                            "string": strings[places].view(np.int64),
                            "around": around.view(np.int64),
                            "doc_id": doc_id,
                            "start": start.astype(np.int32),
                            "end": end.astype(np.int32),
                        }
                    )
                )
            if found:
                yield pd.concat(found)

    return find


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in slices(batches):
        found = []
        for doc_id, text, spans in batch.itertuples(index=False):
            data = _bytes(text)
            found += [(s["string"], doc_id, s["start"], data[s["start"] : s["end"]]) for s in spans]
        yield pd.DataFrame(found, columns=["string", "doc_id", "start", "data"])


def _repeated_windows(least: int):
    """Runs covered by windows that start at more than one place among the surroundings given."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [WindowHasher(data).every(least) for data in rows["data"]]
        counts = [len(h) for h in hashes]
        offsets = np.concatenate([np.arange(n) for n in counts])
        doc = np.repeat(rows["doc_id"].to_numpy(), counts)
        start = np.repeat(rows["start"].to_numpy().astype(np.int64), counts) + offsets
        string = np.concatenate(hashes)
        order = np.lexsort((start, doc, string))
        string, doc, start = string[order], doc[order], start[order]
        new = np.ones(len(string), bool)  # the same place may be reached from two anchors
        new[1:] = (string[1:] != string[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])
        string, doc, start = string[new], doc[new], start[new]
        same = string[1:] == string[:-1]
        repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        doc, start = doc[repeated], start[repeated]
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        if not len(doc):
            return pd.DataFrame({"doc_id": doc, "start": start, "end": start})
        first = np.ones(len(doc), bool)
        first[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + least)
        last = np.append(first[1:], True)
        return pd.DataFrame({"doc_id": doc[first], "start": start[first], "end": start[last] + least})

    return search


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _saved(rows: DataFrame) -> DataFrame:
    """``rows`` written as Parquet to the shared work folder and read back: far smaller than a checkpoint of hashes."""
    path = new_work_area(rows.sparkSession, "repeats")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repeated_spans(docs: DataFrame, least: int = 400) -> DataFrame:
    """Spans of bytes that a string of ``least`` bytes covers which also starts elsewhere.

    ``docs`` has ``doc_id`` (unique) and ``text``. Elsewhere is any other
    place, in the same document too; strings may overlap but never cross
    documents. Returns ``doc_id``, ``start`` and ``end`` (bytes of the UTF-8
    text); spans of a document may overlap, and documents without any are absent.
    """
    texts = docs.select("doc_id", "text")
    anchors = _saved(
        texts.mapInPandas(_anchors(least), "string long, around long, doc_id long, start int, end int")
    )
    shared = anchors.groupBy("string").count().where("count > 1").select("string")
    anchors = _saved(anchors.join(shared, "string", "leftsemi"))
    classes = _saved(
        anchors.groupBy("string", "around").agg(
            F.count("*").alias("places"), F.min(F.struct("doc_id", "start", "end")).alias("one")
        )
    )
    whole = anchors.join(classes.where("places > 1").select("string", "around"), ["string", "around"], "leftsemi")
    varied = classes.groupBy("string").count().where("count > 1").select("string")
    wanted = (
        classes.join(varied, "string", "leftsemi")
        .groupBy(F.col("one.doc_id").alias("doc_id"))
        .agg(F.collect_list(F.struct("string", "one.start", "one.end")).alias("spans"))
    )
    surroundings = texts.join(wanted, "doc_id").mapInPandas(
        _surroundings, "string long, doc_id long, start int, data binary"
    )
    surroundings = _saved(surroundings.withColumn("place", F.xxhash64("doc_id", "start")))
    bins = 1 + surroundings.count() // BIN_ROWS
    edges = (
        block_pairs(surroundings.withColumn("bin", F.pmod("string", F.lit(bins))), ["bin"], "place", BLOCK_ROWS)
        .groupBy("bin", "low_block", "high_block")
        .applyInPandas(_repeated_windows(least), "doc_id long, start int, end int")
    )
    return whole.select("doc_id", "start", "end").unionByName(edges)


def _spans_by_document(docs: DataFrame, least: int) -> DataFrame:
    """Each row of ``docs`` as ``record``, with its ``text`` and the ``spans`` to look at."""
    spans = repeated_spans(docs, least).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("record")
    return docs.select("doc_id", whole).join(spans, "doc_id", "left").select("record", "record.text", "spans")


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    removed, kept = [], []
    for text, found in zip(texts, spans):
        data = _bytes(text)
        runs = _merge([(s["start"], s["end"]) for s in found]) if found is not None else []
        cuts = [0, *(at for run in runs for at in run), len(data)]
        removed.append([{"start": start, "end": end} for start, end in runs])
        kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
    return pd.DataFrame({"removed": removed, "kept": kept})


def remove_repeats(docs: DataFrame, least: int = 400) -> DataFrame:
    """``docs`` with the repeated spans of each text and what is left without them.

    Adds ``removed`` (the maximal runs of removed bytes, in order) and ``kept``
    (the other bytes of the UTF-8 text; an edge may cut a character). Every
    copy of a passage goes, as all are judged on the input. A null text counts
    as empty. An empty table stays empty; columns named like the new ones are
    replaced, all others are kept.
    """
    docs = docs.drop("removed", "kept")
    without = F.pandas_udf(_without, f"removed {SPANS}, kept binary")
    cut = _spans_by_document(docs, least).select("record", without("text", "spans").alias("cut"))
    return cut.select("record.*", "cut.*")


def cut_words(text: str, spans: list[tuple[int, int]], words: int) -> str:
    """``text`` without those runs of bytes that hold at least ``words`` whole words.

    Words that a run covers in part stay, so no word is damaged or joined to another.
    """
    data, kept, at = _bytes(text), [], 0
    for start, end in _merge(spans):
        while 0 < start < end and not data[start - 1 : start].isspace():
            start += 1
        while start < end < len(data) and not data[end : end + 1].isspace():
            end -= 1
        if len(data[start:end].split()) >= words:
            kept.append(data[at:start])
            at = end
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def drop_repeated_passages(docs: DataFrame, words: int = 51, least: int = 200) -> DataFrame:
    """``docs`` without passages of ``words`` words or more that occur elsewhere in the corpus.

    Passages are found as runs of repeated strings of ``least`` bytes, so those
    of fewer bytes stay: 99 of 100 runs of 51 words in western languages have
    over 240. Every copy of a passage goes, and whole words only; all else in a
    text stays as it is. Documents with nothing left but white space go, if
    anything was cut. All columns are kept.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        pairs = zip(texts, spans)
        return pd.Series([t if s is None else cut_words(t, [(x["start"], x["end"]) for x in s], words) for t, s in pairs])

    cut = cut.asNondeterministic()  # else Spark cuts every text twice: for the filter below and for the result
    repeated = F.when(F.col("spans").isNotNull(), F.col("text"))  # other texts need not go to Python
    left = _spans_by_document(docs, least).withColumn("left", F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut(repeated, "spans")))
    empty = F.col("spans").isNotNull() & ~F.coalesce(F.col("left").rlike(r"\S"), F.lit(False))
    return left.where(~empty).select(F.col("record").withField("text", F.col("left")).alias("record")).select("record.*")
