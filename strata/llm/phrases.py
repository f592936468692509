"""Collocations: phrases of two and three words that occur together more often than apart.

Every task counts the phrases of its texts in a trie of bounded size. When the
trie is full, its largest subtrees leave as sorted runs. Spark brings the runs of
a prefix partition (phrases whose first two words hash alike) together, where
they are merged and rare phrases go; nothing is left out before all runs of a
phrase have met. Scores then come from joins among the frequent phrases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.phrase_trie import WORD_BITS, PhraseTrie
from strata.llm.rolling import mix
from strata.storage import materialize

#: Phrases held in a task's tries, and distinct words they may use.
MOST_PHRASES = 500_000
MOST_WORDS = 200_000
#: Bytes of text taken apart at once, and text behind one prefix partition.
SLICE = 1 << 20
PARTITION_BYTES = 1 << 22
#: Bytes between the pieces of a text become full stops, tabs become spaces.
PIECES = bytes.maketrans(b",;:!?\n\v\f\r\t", b"......... ")
RUN = "lang string, part long, phrases binary, counts binary"


class _WordIds(dict):
    """Ids from 1 in order of appearance; the full stop between pieces has id 0."""

    def __init__(self) -> None:
        super().__init__({b".": 0})
        self._hashes = np.zeros(0, np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def hashes(self) -> np.ndarray:
        """Hashes of all words, by id."""
        new = map(xxhash.xxh64_intdigest, islice(self, len(self._hashes), None))
        self._hashes = np.append(self._hashes, np.fromiter(new, np.uint64, len(self) - len(self._hashes)))
        return self._hashes


def _slices(texts: Iterable[bytes]) -> Iterator[bytes]:
    """All texts with a break after each, in slices of a good megabyte that end between words."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        start = 0
        while start >= 0:
            end = text.find(b" ", start + SLICE)
            held.append(text[start:end] if end >= 0 else text[start:] + b"\n")
            size += len(held[-1])
            start = end
            if size >= SLICE:
                yield b"".join(held).lower().translate(PIECES).replace(b".", b" . ")
                held, size = [], 0
    yield b"".join(held).lower().translate(PIECES).replace(b".", b" . ")


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct packed phrases of one to three words, ascending, and their counts.

    The first two ids are the words before this slice: phrases end in the slice.
    """
    first, second, third = ids[:-2], ids[1:-1], ids[2:]
    word, pair = third > 0, (second > 0) & (third > 0)
    triple = pair & (first > 0)
    phrases = [
        third[word] << 2 * WORD_BITS,
        (second[pair] << 2 * WORD_BITS) | (third[pair] << WORD_BITS),
        (first[triple] << 2 * WORD_BITS) | (second[triple] << WORD_BITS) | third[triple],
    ]
    return np.unique(np.concatenate(phrases), return_counts=True)


def _runs(lang: str, phrases: np.ndarray, counts: np.ndarray, words: _WordIds, parts: int) -> pa.RecordBatch:
    """One row for each prefix partition: its phrases in order, a line each, and their counts."""
    mask = (1 << WORD_BITS) - 1
    ids = [phrases >> 2 * WORD_BITS, (phrases >> WORD_BITS) & mask, phrases & mask]
    hashes = words.hashes()
    part = mix(hashes[ids[0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[ids[1]]) % np.uint64(parts)
    bare = pa.array([b"", *islice(words, 1, None)], pa.large_binary())
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(bare).to_numpy()] = np.arange(len(words))
    order = np.lexsort([rank[ids[2]], rank[ids[1]], rank[ids[0]], part])
    part = part[order]
    starts = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
    space, end, nothing = (pa.scalar(mark, pa.large_binary()) for mark in (b" ", b"\n", b""))
    later = pc.if_else(pc.equal(bare, nothing), nothing, pc.binary_join_element_wise(space, bare, nothing))
    columns = [held.take(pa.array(i[order])) for held, i in zip((bare, later, later), ids)]
    lines = pc.binary_join_element_wise(*columns, end, nothing)
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset : lines.offset + len(lines) + 1]
    data, times = lines.buffers()[2], counts[order].astype("<i8")
    ends = [*starts[1:].tolist(), len(part)]
    return pa.RecordBatch.from_pydict(
        {
            "lang": pa.array([lang] * len(starts), pa.string()),
            "part": pa.array(part[starts].astype(np.int64)),
            "phrases": pa.array([data[offsets[a] : offsets[b]].to_pybytes() for a, b in zip(starts, ends)], pa.binary()),
            "counts": pa.array([times[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        }
    )


def _count_phrases(parts: int):
    """For batches of (lang, text): the runs of phrase counts of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tries = _WordIds(), {}

        def spill(most_left: int) -> Iterator[pa.RecordBatch]:
            for lang, trie in sorted(tries.items(), key=lambda item: -item[1].phrases):
                others = sum(other.phrases for other in tries.values()) - trie.phrases
                phrases, counts = trie.take(max(0, most_left - others))
                if len(phrases):
                    yield _runs(lang, phrases, counts, ids, parts)

        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                before = np.zeros(2, np.int64)
                for part in _slices(text.as_py() for text in texts):
                    if len(ids) > MOST_WORDS:
                        yield from spill(0)
                        # The two words before this slice keep their ids.
                        words = list(ids)
                        carried = [words[number] for number in before]
                        ids = _WordIds()
                        before = np.array([ids[word] for word in carried], np.int64)
                    words = part.split()
                    numbers = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
                    numbers = np.concatenate([before, numbers])
                    before = numbers[-2:]
                    tries.setdefault(lang, PhraseTrie()).add(*_counted(numbers))
                    if sum(trie.phrases for trie in tries.values()) > MOST_PHRASES:
                        yield from spill(MOST_PHRASES // 4)
        yield from spill(0)
        pa.default_memory_pool().release_unused()

    return count


def _merge_runs(least: int):
    """For the runs of one prefix partition: phrases that occur often enough, and how many words there are."""

    def merge(key: tuple, runs: pa.Table) -> pa.Table:
        data = b"".join(runs["phrases"].to_pylist())
        counts = np.frombuffer(b"".join(runs["counts"].to_pylist()), "<i8")
        letters = np.frombuffer(data, np.uint8)
        ends = np.flatnonzero(letters == ord("\n")) + 1
        offsets = np.concatenate([[0], ends]).astype("<i8")
        lines = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        order = pc.sort_indices(lines).to_numpy()
        lines = lines.take(pa.array(order))
        first = np.concatenate([[True], pc.not_equal(lines[1:], lines[:-1]).to_numpy(zero_copy_only=False)])
        starts = np.flatnonzero(first)
        totals = np.add.reduceat(counts[order], starts)
        spaces = np.cumsum(letters == ord(" "))
        single = np.diff(np.concatenate([[0], spaces[ends - 1]])) == 0
        often = totals >= least
        phrases = [line[:-1] for line in lines.take(pa.array(starts[often])).to_pylist()]
        return pa.table(
            {
                "lang": pa.array([key[0].as_py()] * (len(phrases) + 1), pa.string()),
                "phrase": pa.array([*phrases, None], pa.binary()),
                "count": pa.array([*totals[often].tolist(), int(counts[single].sum())], pa.int64()),
            }
        )

    return merge


def phrase_counts(docs: DataFrame, least: int = 10) -> DataFrame:
    """How often each phrase of one to three words occurs in all texts of a language.

    Columns lang, phrase and count, for phrases that occur ``least`` times or
    more; the row with a null phrase counts all words of the language. ``A-Z``
    count as ``a-z``. A phrase lies within a piece: the text between marks
    ``.,;:!?`` and line ends. Texts of any length are taken apart in slices;
    null texts are empty and a null lang is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    texts = texts.where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shuffle = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(4 * shuffle, size // PARTITION_BYTES)
    runs = texts.mapInArrow(_count_phrases(parts), RUN)
    merged = runs.groupBy("lang", "part").applyInArrow(_merge_runs(least), "lang string, phrase binary, count long")
    frequent = materialize(merged.withColumn("phrase", F.col("phrase").cast("string")))
    words = frequent.where("phrase is null").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return frequent.where("phrase is not null").unionByName(words)


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` best-scored phrases of two and three words in each language.

    A phrase with count ``a`` is cut into a first part with count ``l`` and a
    rest with count ``r``, where ``floor(1000000 * a * a / (l * r))`` is lowest
    (of equal ones, after the fewest words). A phrase goes if a longer one that
    holds it occurs at least ``covered`` percent as often. ``n`` is the number
    of words of the language. Ties: greater ``a``, then lesser phrase by bytes.
    Tables without frequent phrases give no rows.
    """
    counts = phrase_counts(docs, least)
    frequent = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = lambda k: F.struct(F.lit(k).alias("k"), part(1, k).alias("first"), part(k + 1, 3).alias("rest"))
    cuts = (
        frequent.withColumn("words", words)
        .where(F.size("words") > 1)
        .withColumn("cut", F.explode(F.when(F.size("words") == 2, F.array(cut(1))).otherwise(F.array(cut(1), cut(2)))))
        .select("lang", "phrase", F.col("count").alias("a"), "cut.*")
    )
    sides = F.explode(F.array(F.struct(F.lit(True).alias("leads"), F.col("first").alias("part")), F.struct(F.lit(False).alias("leads"), F.col("rest").alias("part"))))
    known = frequent.select("lang", F.col("phrase").alias("part"), F.col("count").alias("held"))
    measured = materialize(cuts.select("lang", "phrase", "a", "k", sides.alias("side")).select("*", "side.*").drop("side").join(known, ["lang", "part"]))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (
        measured.groupBy("lang", "phrase", "a", "k")
        .agg(F.max(F.when(F.col("leads"), F.col("held"))).alias("l"), F.max(F.when(~F.col("leads"), F.col("held"))).alias("r"))
        .withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * (wide("a") * wide("a")).cast("decimal(31,0)"))
        .withColumn("under", wide("l") * wide("r"))
        .withColumn("score", F.expr("over div under"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.*")
    )
    longer = (
        measured.where((100 * F.col("a") >= covered * F.col("held")) & F.col("part").contains(" "))
        .select("lang", F.col("part").alias("phrase"))
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    return (
        scored.join(longer, ["lang", "phrase"], "left_anti")
        .withColumn("rank", rank.cast("long"))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
