"""Collocation mining against a brute-force count. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from strata.llm import phrase_trie, phrases
from strata.llm.phrase_trie import WORD_BITS, PhraseTrie
from strata.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, part string, phrase string, count string"


def _rows() -> list[tuple]:
    rnd = random.Random(3)
    words = ["the", "of", "Of", "é", "É", "na", "x-y", "a", "b", " ", "it's", "▁"]
    rows = []
    for number in range(300):
        ends = rnd.choices([" ", "  ", "\t", ". ", ",", "\n", "\r\n", "!", " : "], [60, 3, 3, 5, 5, 5, 2, 2, 2], k=120)
        text = "".join(rnd.choice(words) + end for end in ends[: rnd.randint(0, 120)])
        rows.append((number % 250, text, [None, "en", "en", "en", "fr"][number % 5], "x", "x", "x"))
    long_text = "New York City is big. " * 3000
    odd = [(900, None, "en"), (901, "", "en"), (902, " \t", None), (903, "...", "und"), (904, long_text, "en"), (905, "w" * 9000, "de")]
    return rows + [(*row, "x", "x", "x") for row in odd]


def _expected(rows: list[tuple], least: int, covered: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at : at + size])] += 1
    found = set()
    for lang, held in counts.items():
        ranked = []
        for phrase, a in held.items():
            if len(phrase) < 2 or a < least:
                continue
            cuts = [(10**6 * a * a // (held[phrase[:k]] * held[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            longer = [other for other in held if len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:])]
            if any(held[other] >= least and 100 * held[other] >= covered * a for other in longer):
                continue
            text = " ".join(phrase)
            ranked.append((-score, -a, text.encode(), text, held[phrase[:k]], held[phrase[k:]]))
        for rank, (score, a, _, text, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, text, -a, l, r, total[lang], -score))
    return found


def test_collocations_equal_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(row) for row in collocations(docs, least=10, covered=50, top=60).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == _expected(rows, 10, 50, 60)


def test_no_phrases(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations(empty).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, "x", "x", "x"), (2, "once only", "en", "x", "x", "x")], SCHEMA)).count() == 0


def test_small_memory_gives_the_same_counts(monkeypatch):
    """Slices, spilled subtrees and forgotten word ids change no count."""
    import pyarrow as pa

    monkeypatch.setattr(phrases, "SLICE", 50)
    monkeypatch.setattr(phrases, "MOST_PHRASES", 40)
    monkeypatch.setattr(phrases, "MOST_WORDS", 9)
    rows = _rows()[:60]
    batch = pa.RecordBatch.from_pydict(
        {"lang": [row[2] or "und" for row in rows], "text": [(row[1] or "").encode() for row in rows]}
    )
    counts: Counter = Counter()
    for run in phrases._count_phrases(parts=3)([batch, batch]):
        for row in run.to_pylist():
            lines = row["phrases"].decode().split("\n")[:-1]
            assert lines == sorted(set(lines), key=lambda line: [word.encode() for word in line.split(" ")])
            for line, count in zip(lines, np.frombuffer(row["counts"], "<i8")):
                counts[row["lang"], line] += int(count)
    wanted: Counter = Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda found: found[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                for at in range(len(words) - size + 1):
                    wanted[lang or "und", " ".join(words[at : at + size])] += 2
    assert counts == wanted


def test_trie_bursts_and_gives_up_whole_subtrees(monkeypatch):
    monkeypatch.setattr(phrase_trie, "BURST", 8)
    shift = phrase_trie.LEVELS[0]
    rnd = np.random.default_rng(1)
    trie, wanted, taken = PhraseTrie(), Counter(), Counter()
    for _ in range(40):
        words = rnd.integers(1, 9, (30, 3)) * [64, 1, 1]
        packed = (words[:, 0] << 2 * WORD_BITS) | (words[:, 1] << WORD_BITS) | words[:, 2]
        wanted.update(packed.tolist())
        trie.add(*np.unique(packed, return_counts=True))
        if trie.phrases > 200:
            phrases_out, counts = trie.take(100)
            assert trie.phrases <= 100 and (np.diff(phrases_out) > 0).all()
            left = {phrase >> shift for held in trie._containers() for phrase in held}
            assert not left & set((phrases_out >> shift).tolist())
            taken.update(dict(zip(phrases_out.tolist(), counts.tolist())))
    taken.update(dict(zip(*(column.tolist() for column in trie.take(0)))))
    assert trie.phrases == 0 and taken == wanted
