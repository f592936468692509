"""Pack tokenized documents into training sequences of a fixed length.

The packing is planned on the histogram of piece lengths, which has as many
entries as a sequence has tokens, however many documents there are: patterns of
two or three lengths that fill a sequence are repeated as often as a
non-negative least-squares fit to the histogram says; what rounding leaves over
is packed best-fit, longest first. Pieces then look up their place by their
length and their rank among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import slices
from strata.storage import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
RANK_BUCKETS = 64
CACHED_WORDS = 150_000
#: UTF-8 words of the letters a-z and of their accented forms up to U+00FF.
LATIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
#: A mark that follows such a letter always starts a new token.
MARK_AFTER_LETTER = re.compile(rb"[!#$%&*,.:;?](?:(?<=[a-z].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))")


def default_tokenizer() -> str:
    """Path of the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Token ids of whole texts, reusing the ids of words seen before.

    For tokenizers that fold case, drop white space, split letters from symbols
    and mark word ends: a text's ids are then those of its words in turn, and a
    word's those of its letters followed by those of the marks behind them.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
        self._tokenizer = Tokenizer.from_file(path)
        self._plain = Tokenizer.from_file(path)  # for Latin letters only, which need no patterns
        self._plain.normalizer = normalizers.Lowercase()
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), to_bytes])
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        """Put words into the cache, which forgets those not met for a long time."""
        known, older = self._known, self._older
        letters, others = [], []
        for word in words:
            if (ids := older.get(word)) is not None:
                known[word] = ids
            elif LATIN_WORD.fullmatch(word):
                letters.append(word)
            else:
                others.append(word)
        if letters:
            found = self._plain.encode_batch_fast([b" ".join(letters).decode()], add_special_tokens=False)[0]
            ids = np.array(found.ids, "<u4")
            ends = [0, *(4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()]
            data = ids.tobytes()
            known.update(zip(letters, map(data.__getitem__, map(slice, ends, ends[1:]))))
        texts = [word.decode("utf-8", "surrogatepass") for word in others]
        for word, found in zip(others, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            known[word] = np.array(found.ids, "<u4").tobytes()

    def ids(self, text: str) -> np.ndarray:
        """Ids of a text, as unsigned 32-bit numbers."""
        if "<|" in text:  # may hold a special token, which is matched before case is folded
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        if len(self._known) > CACHED_WORDS:
            self._known, self._older = {}, self._known
        words = MARK_AFTER_LETTER.sub(rb" \g<0>", text.encode("utf-8", "surrogatepass").lower()).split()
        if new := set(words).difference(self._known):
            self._learn(new)
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), "<u4")


def _cut(tokenizer_path: str, sequence: int, end_id: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokenizer.ids(text or ""), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), sequence)):
                    part = ids[start : start + sequence]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def cut_documents(docs: DataFrame, tokenizer_path: str, sequence: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of all documents, each at most ``sequence`` tokens long.

    A document is its token ids and ``end_id``; a null text counts as empty, so
    every document has a piece. Only documents longer than a sequence are cut.
    Columns: doc_id, piece (from 0), start (the document's tokens before it),
    length and ids_crc32 (checksum of its little-endian 32-bit ids).
    """
    return docs.select("doc_id", "text").mapInPandas(_cut(tokenizer_path, sequence, end_id), PIECES)


def length_patterns(sequence: int, grid: int = 64) -> np.ndarray:
    """Patterns of up to three lengths that fill a sequence exactly, one a row; 0 stands for none.

    All pairs, and the triples whose two smaller lengths lie on a grid.
    """
    pairs = np.arange(1, sequence // 2 + 1)
    step = max(1, sequence // grid)
    b, c = (x.ravel() for x in np.meshgrid(np.arange(step, sequence, step), np.arange(step, sequence, step)))
    a = sequence - b - c
    fits = (a >= b) & (b >= c)
    return np.concatenate(
        [
            np.column_stack([sequence - pairs, pairs, np.zeros_like(pairs)]),
            np.column_stack([a[fits], b[fits], c[fits]]),
        ]
    )


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeats of the patterns whose lengths come nearest to the histogram in least squares.

    Accelerated projected gradient; entry 0 of the histogram is not used.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0

    def used(repeats: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(column, repeats, len(wanted)) for column in patterns.T)
        total[0] = 0
        return total

    probe = np.ones(len(patterns))
    for _ in range(30):
        back = used(probe)[patterns].sum(axis=1)
        largest = float(np.linalg.norm(back))
        probe = back / largest
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        slope = (used(ahead) - wanted)[patterns].sum(axis=1)
        new = np.maximum(0, ahead - slope / largest)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, repeats, pace = new + (pace - 1) / faster * (new - repeats), new, faster
    return repeats


def pack_lengths(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in order) and how often each is packed; together they use the histogram up.

    ``histogram[n]`` counts the pieces of n tokens; its last entry is the full length.
    """
    sequence = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...], times: int) -> None:
        for length in lengths:
            left[length] -= times
        plan.append((lengths, times))

    if left[sequence]:
        take((sequence,), int(left[sequence]))
    patterns = length_patterns(sequence)
    repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
    for row in np.flatnonzero(repeats):
        lengths = tuple(int(x) for x in patterns[row] if x)
        most = min(int(left[n]) // lengths.count(n) for n in lengths)
        if times := min(int(repeats[row]), most):
            take(lengths, times)

    # Best fit: the longest piece goes where the least room is left that holds it.
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(sequence, 0, -1):
        count = int(left[length])
        while count:
            order = sorted(room for room in rooms if rooms[room])
            at = int(np.searchsorted(order, length))
            if at < len(order):
                room = order[at]
                lengths, times = rooms[room].pop()
                moved = min(times, count)
                if times > moved:
                    rooms[room].append((lengths, times - moved))
            else:
                room, lengths, moved = sequence, (), count
                fits = sequence // length
                if fits > 1 and count >= fits:
                    moved = count // fits
                    rooms.setdefault(sequence - fits * length, []).append(((length,) * fits, moved))
                    count -= moved * fits
                    continue
            rooms.setdefault(room - length, []).append(((*lengths, length), moved))
            count -= moved
    plan += [item for room in rooms.values() for item in room]
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each run of pieces of one length and pattern slot: first rank, first sequence and offset."""
    taken: dict[int, int] = {}
    rows = []
    first = 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append((length, rank, first, offset))
            taken[length] = rank + times
            offset += length
        first += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"key": table[:, 0] << 48 | table[:, 1], "rank": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def _place(places: dict[str, np.ndarray]):
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("rank").to_numpy(np.int64)
            row = np.searchsorted(places["key"], batch["length"].to_numpy(np.int64) << 48 | rank, "right") - 1
            yield batch.assign(
                sequence_id=places["sequence"][row] + rank - places["rank"][row], offset=places["offset"][row]
            )

    return place


def pack_pieces(pieces: DataFrame, sequence: int = 2048) -> DataFrame:
    """``pieces`` with the sequence and the offset in it where each one goes.

    ``pieces`` is what ``cut_documents`` returns, each of 1 to ``sequence``
    tokens; repeated rows are packed as often as they occur. Adds
    ``sequence_id`` and ``offset``; the pieces of a sequence follow each other
    without gaps. Only the histogram of lengths reaches the driver. Ranks are
    counted in buckets, so a length that very many pieces share is split.
    """
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)).cast("int"))
    bucketed = materialize(bucketed)
    counts = bucketed.groupBy("length", "bucket").count().collect()
    histogram = np.zeros((sequence + 1, RANK_BUCKETS), np.int64)
    for row in counts:
        histogram[row.length, row.bucket] = row["count"]
    before = np.cumsum(histogram, axis=1) - histogram
    places = _places(pack_lengths(histogram.sum(axis=1)))
    starts = pieces.sparkSession.createDataFrame(
        [(int(r.length), int(r.bucket), int(before[r.length, r.bucket])) for r in counts],
        "length long, bucket int, before long",
    )
    return (
        bucketed.join(starts, ["length", "bucket"])
        .selectExpr(
            "doc_id", "piece", "start", "length", "ids_crc32",
            "before + row_number() over (partition by length, bucket order by doc_id, piece) - 1 as rank",
        )
        .mapInPandas(_place(places), f"{PIECES}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut all documents into token pieces and pack them into as few sequences as the plan needs."""
    return pack_pieces(cut_documents(docs, tokenizer_path, sequence, end_id), sequence)
