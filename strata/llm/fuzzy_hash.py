"""Context-triggered piecewise hashes: fingerprints that stay alike when a text is edited.

A rolling hash of the last seven bytes decides where a piece ends, so an edit
moves only the pieces it touches. Each piece becomes one character. A
fingerprint holds the characters for a block size that fits the text's length
and for the next larger one, each spanning the whole text: text that repeats
itself has more characters, not fewer pieces. Two fingerprints are compared where their block
sizes agree, by the edit distance of their characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from strata.llm.neighbours import ordered_runs
from strata.llm.rolling import WindowHasher

CONTEXT_BYTES = 7
LEAST_PIECES = 32
#: Characters in a row that two signatures must share to be compared at all; fewer for signatures of under 16.
COMMON_RUN = 4
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprint(text: str | None) -> str:
    """``block size:signature:signature at twice the block size`` of a whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    hasher = WindowHasher(data)
    context = hasher.every(CONTEXT_BYTES)
    size = 1
    ends = np.arange(len(context))
    while True:
        larger = ends[context[ends] & np.uint64(2 * size - 1) == np.uint64(2 * size - 1)]
        if len(larger) < LEAST_PIECES:
            return f"{size}:{_letters(hasher, ends)}:{_letters(hasher, larger)}"
        size, ends = 2 * size, larger


def _letters(hasher: WindowHasher, ends: np.ndarray) -> str:
    """One letter for each piece between boundaries, from the start of the text to its end."""
    if hasher.size == 0:
        return ""
    cuts = ends + CONTEXT_BYTES
    cuts = np.concatenate([[0], cuts[cuts < hasher.size], [hasher.size]])
    return LETTERS[(hasher.at(cuts[:-1], cuts[1:]) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def _same_letters(a: str, b: str) -> float:
    """1 less the share of letters to insert or delete to turn one signature into the other."""
    if not a or not b:
        return 0.0
    run = min(COMMON_RUN, max(1, min(len(a), len(b)) // 4))
    if {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i : i + run] for i in range(len(b) - run + 1)):
        return 0.0
    # What both start or end with is common to them; only the rest is searched, with the longer one in the table.
    total, same = len(a) + len(b), len(commonprefix((a, b)))
    a, b = a[same:][::-1], b[same:][::-1]
    ending = len(commonprefix((a, b)))
    a, b = sorted((a[ending:], b[ending:]), key=len, reverse=True)
    places: dict[str, int] = {}
    for at, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << at
    # Longest common subsequence, a column of the edit table in one integer.
    full = (1 << len(a)) - 1
    row = full
    for letter in b:
        hit = row & places.get(letter, 0)
        row = ((row + hit) | (row - hit)) & full
    common = same + ending + len(a) - row.bit_count()
    return 2 * common / total


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; 1 for equal ones, 0 if no block size agrees."""
    if a == b:
        return 1.0
    (size_a, short_a, long_a), (size_b, short_b, long_b) = a.split(":"), b.split(":")
    size_a, size_b = int(size_a), int(size_b)
    if size_a == size_b:
        return max(_same_letters(short_a, short_b), _same_letters(long_a, long_b))
    if size_a == 2 * size_b:
        return _same_letters(short_a, long_b)
    if size_b == 2 * size_a:
        return _same_letters(long_a, short_b)
    return 0.0


def splice(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``other``."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row of a run against the one after it; a run's last row is a guest and only looked at."""
    held = None
    for batch in batches:
        out = []
        for doc_id, text, run, guest in batch[["doc_id", "text", "run", "guest"]].itertuples(index=False):
            text = text or ""
            mark = fingerprint(text)
            if held is not None and held[3] == run:
                own_id, own_text, own_mark, _ = held
                edited = splice(own_text, text)
                edited_mark = fingerprint(edited)
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                out.append(
                    (
                        own_id, len(own_text), digest, own_mark, edited_mark,
                        likeness(own_mark, edited_mark), likeness(own_mark, mark),
                    )
                )
            held = None if guest else (doc_id, text, mark, run)
        yield pd.DataFrame(out, columns=RESULT_COLUMNS)


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
RESULT_COLUMNS = [part.split()[0] for part in RESULT.split(", ")]


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How well fingerprints survive an edit: each document against an edited copy and an unrelated text.

    ``docs`` has ``doc_id`` (unique) and ``text`` (null counts as empty); other
    columns are ignored. The edited copy ends in the start of the next document
    in descending ``doc_id`` order (the last is followed by the first, a single
    document by itself). ``near_edited`` and ``near_next`` are the likeness of
    the document's fingerprint to those of the edited copy and of the next
    document. An empty table gives an empty result.
    """
    return ordered_runs(docs.select("doc_id", "text"), "doc_id").mapInPandas(_compare, RESULT)
