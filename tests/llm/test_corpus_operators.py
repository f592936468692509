"""Corpus operators against brute-force versions on small tables built here, odd rows included.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.fuzzy_hash import edit_resistance, fingerprint, likeness, splice
from strata.llm.merge import merge_runs
from strata.llm.minhash import near_duplicates
from strata.llm.mixing import mix_sources, plan_mix
from strata.llm.packing import WordTokenizer, default_tokenizer, pack_documents, pack_lengths
from strata.llm.quality import fit_quality, score_quality
from strata.llm.repeated_spans import cut_words, drop_repeated_passages, remove_repeats
from strata.llm.shards import balanced_shards
from strata.llm.url_filter import filter_captures
from strata.llm.vector_links import link_vectors
from strata.llm.warc import capture_history, write_archives
from strata.storage import new_work_area

# Columns beyond those needed, named like columns the operators add.
SCHEMA = "doc_id long, text string, source string, shard string, score string, removed string, component_id string"


def _texts() -> list[str | None]:
    rnd = random.Random(7)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rnd.choices(words, k=n))
    base, shared = prose(200), prose(90)
    texts: list[str | None] = [None, "", "  \n", "one", "One", "a b c", base, base, base.upper()]
    for edits in range(1, 30):
        changed = base.split()
        for _ in range(edits):
            changed[rnd.randrange(len(changed))] = "edited"
        texts.append(" ".join(changed))
    texts += [f"{prose(30)} {shared} {prose(40)}" for _ in range(6)]
    texts += ["na " * 400, "na " * 400 + "end", prose(6000), *[prose(rnd.randint(1, 150)) for _ in range(60)]]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, text, [None, "a", "b", "é"][i % 4], "x", "x", "x", "x") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text for row in docs.collect()}


def _groups(ids, links) -> dict[int, int]:
    """Smallest id reachable from each id."""
    part = {i: i for i in ids}
    for _ in ids:
        before = dict(part)
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
        if part == before:
            break
    return part


def test_connected_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 50), (50, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 100: 50}


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = sorted(texts)
    linked = lambda a, b: a and b and 100 * len(a & b) >= 75 * len(a | b)
    links = [(a, b) for a in ids for b in ids if a < b and linked(sets[a], sets[b])]
    groups = _groups(ids, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), groups[i], groups[i] == i) for i in ids}


@pytest.mark.parametrize("block_rows", [5, 8192])
def test_vector_links_equal_brute_force(spark, block_rows):
    rnd = np.random.default_rng(3)
    centre = rnd.normal(size=(4, 8))
    vectors = [list(map(float, centre[i % 4] + rnd.normal(size=8) * 0.15)) for i in range(80)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 8, [float("nan")] * 8, [1.0] * 7, [None] * 8]
    rows = [(i, v, [1, 2, None][i % 7 % 3]) for i, v in enumerate(vectors)]
    ok = lambda v: bool(v) and None not in v and np.isfinite(v).all() and any(v)
    cos = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [
        (i, j)
        for i, a, la in rows
        for j, b, lb in rows
        if i < j and la is not None and la == lb and ok(a) and ok(b) and len(a) == len(b) and cos(a, b) >= 0.93
    ]
    counts, groups = Counter(x for link in links for x in link), _groups([r[0] for r in rows], links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df, block_rows=block_rows).collect()}
    assert got == {i: (counts[i], groups[i]) for i, _, _ in rows}


@pytest.mark.parametrize("least", [40, 400])
def test_repeated_spans_equal_brute_force(docs, texts, least):
    data = {i: (text or "").encode() for i, text in texts.items()}
    seen = Counter(d[k : k + least] for d in data.values() for k in range(len(d) - least + 1))
    for row in remove_repeats(docs, least).select("doc_id", "removed", "kept").collect():
        d = data[row.doc_id]
        covered = np.zeros(len(d) + 1, int)
        for k in range(len(d) - least + 1):
            if seen[d[k : k + least]] > 1:
                covered[k : k + least] = 1
        edges = np.flatnonzero(np.diff(covered, prepend=0))
        assert [tuple(s) for s in row.removed] == list(zip(edges[::2], edges[1::2]))
        assert bytes(row.kept) == bytes(c for c, gone in zip(d, covered) if not gone)


def _records(docs):
    text = F.coalesce("text", F.lit(""))
    # Columns named like the operator's own helpers come back unchanged.
    return docs.select("doc_id", "text", F.xxhash64(text).alias("text_key"), (F.octet_length(text) + 8).alias("size"), *[F.lit("x").alias(name) for name in ("part", "home", "record", "key", "slot")])


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = balanced_shards(_records(docs), key="text_key", weight="size", shards=4).collect()
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for row in rows:
        size[row.shard] += row.size
        slots[row.shard].append(row.slot)
        homes[row.text or ""].add(row.shard)
        assert (row.part, row.home, row.record, row.key) == ("x", "x", "x", "x")
    assert {r.doc_id: r.text for r in rows} == texts and len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in homes.values())
    largest = max(len((t or "").encode()) + 8 for t in texts.values())
    rest = sorted(size.values())[:3]  # one text is larger than a shard and has one to itself
    assert max(size.values()) == largest and max(rest) <= 1.05 * min(rest)


def test_shards_with_a_third_of_equal_rows(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "").otherwise(F.repeat(F.col("id").cast("string"), 20)).alias("text"))
    found = balanced_shards(_records(rows), key="text_key", weight="size", shards=8).groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("rows"), F.max("slot").alias("last")).collect()
    sizes = [row.size for row in found]
    assert len(found) == 8 and max(sizes) <= 1.02 * min(sizes)
    assert sum(row.rows for row in found) == 30_000 and all(row.last == row.rows - 1 for row in found)


def test_mix_meets_targets_and_repeats(docs, texts):
    plan = plan_mix(docs).collect()
    assert sorted(r.doc_id for r in plan) == sorted(texts)
    assert all(r.size == len((texts[r.doc_id] or "").encode().split()) and len(r.shards) <= 2 for r in plan)
    taken, target = Counter(), {}
    for r in plan:
        taken[r.source_size] += r.size * len(r.shards)
        target[r.source_size] = r.target
    total = sum(r.size for r in plan)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 0.1 * t and t <= 2 * s for s, t in target.items())
    assert sorted(map(str, plan)) == sorted(map(str, plan_mix(docs).collect()))
    clashing = docs.withColumns({name: F.col("doc_id") for name in ("_copy", "_shard", "_place", "copy", "place", "document")})
    rows = mix_sources(clashing).collect()
    assert Counter(r.doc_id for r in rows) == Counter({r.doc_id: len(r.shards) for r in plan if r.shards})
    assert all({r["_copy"], r["_shard"], r["_place"], r["copy"], r["place"], r["document"]} == {r.doc_id} for r in rows)


def test_mix_fills_targets_past_a_document_that_does_not_fit(spark):
    # One of the sources has a document of nearly half its words, in a block that is needed in part.
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    for at in (0, 250):
        size = F.when(F.col("doc_id") == at, 9000).otherwise(10 + F.col("doc_id") % 7)
        plan = plan_mix(rows.withColumn("text", F.repeat(F.lit("w "), size.cast("int"))), budget=0.5).collect()
        assert sum(r.size * len(r.shards) for r in plan) == pytest.approx(plan[0].target, abs=10)


def test_packed_pieces_are_the_tokenizers_ids(docs, texts):
    whole = WordTokenizer(default_tokenizer())._tokenizer
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, default_tokenizer(), sequence=256).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.piece, row.start, row.length, row.ids_crc32))
    for parts in sequences.values():
        parts.sort()
        assert all(offset == sum(n for _, n in parts[:k]) for k, (offset, _) in enumerate(parts))
        assert sum(n for _, n in parts) <= 256
    for i, text in texts.items():
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cut = [ids[k : k + 256] for k in range(0, len(ids), 256)]
        assert sorted(pieces[i]) == [(k, 256 * k, len(p), zlib.crc32(p.tobytes())) for k, p in enumerate(cut)]


def test_pack_lengths_uses_every_piece_and_wastes_little():
    rnd = np.random.default_rng(1)
    histogram = np.bincount(np.minimum(1 + rnd.geometric(1 / 300, 50_000), 1024), minlength=1025)
    used, count = np.zeros(1025, int), 0
    for lengths, times in pack_lengths(histogram):
        assert sum(lengths) <= 1024
        count += times
        for length in lengths:
            used[length] += times
    assert (used == histogram).all()
    assert count <= 1.01 * (histogram * np.arange(1025)).sum() / 1024 + 1


def test_word_tokenizer_equals_the_tokenizer_on_odd_text():
    # Odd words, made up for the test: marks, accents, signs next to letters, contractions, combining characters.
    texts = [
        "", " \t\n", "A.b,c!!d &&&", 'x"... "a",b', "don't, I'll.", "É.b ß.x naïve? ÀÉ,Ñ!", "×.a ÷,a x×y",
        "”.a a…,b", "İ,x. Ÿ.", "3.14,5 a1.b2 a_b.,c", "\u0958, Σ.Σ", "e\u0301.e a\u0301, .\u0301a a.\u0338b",
        "a\u00a0b\u2003c.", "<|endoftext|> a", "word " * 5000, "漢字,かな。",
        "a b. c*** d's. İST!", "<|endoftext|> X", "<|ENDOFTEXT|>. x", "ÉΣ. 'S. don'T. 12.5 ２. \x1c é", "x)!! .a. 'll.,",
    ]
    tokenizer = WordTokenizer(default_tokenizer())
    for text in texts + texts:  # the second time from the cache
        assert list(tokenizer.ids(text)) == tokenizer._tokenizer.encode(text, add_special_tokens=False).ids


def test_quality_separates_held_out_examples(spark):
    rnd = random.Random(2)
    words = ["".join(rnd.choices("aeiounrst", k=rnd.randint(2, 8))) for _ in range(200)]
    rows = []
    for i in range(300):
        text = " ".join(rnd.choices(words, k=80))
        rows.append((i, text.upper().replace(" ", "!! ") if i % 3 == 0 else text, int(i % 3 > 0)))
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = known.select("doc_id", "quality")
    model = fit_quality(known.where("doc_id < 200"), labels)
    scored = score_quality(known.where("doc_id >= 200"), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.95
    blank = score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert blank[0].score == blank[1].score and 0 <= blank[0].score <= 1
    assert fit_quality(known, labels.limit(0)).weights == (0.0, 0.0, 0.0)


def test_fingerprints_survive_edits(docs, texts):
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in edit_resistance(docs).collect()}
    for k, i in enumerate(order):
        text, following = texts[i] or "", texts[order[(k + 1) % len(order)]] or ""
        edited, row = splice(text, following), rows[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert row.near_next == likeness(fingerprint(text), fingerprint(following))
    long = [r for r in rows.values() if r.n_chars > 300 and "na na" not in texts[r.doc_id]]
    assert np.median([r.near_edited for r in long]) > 0.5


def test_fingerprints_tell_apart_what_follows_many_equal_lines():
    rnd = random.Random(0)
    start = "The same line of a log, again and again. " * 100
    one, other = (" ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(600)) for _ in range(2))
    whole = fingerprint(start + one)
    assert likeness(whole, fingerprint(start + other)) < 0.8
    assert likeness(whole, fingerprint(start + one.replace(one[700:706], "edited"))) > 0.98


def test_archives_return_every_page_in_order(spark):
    big = "<p>é</p>" * 200
    rows = [(1, "http://b.org/x", big), (2, "http://a.org/", "small"), (3, None, None), (4, "http://a.org/ y", big)]
    rows += [(5, "http://a.org/", "small"), (6, "http://c.org", "WARC/1.1\r\n\r\n" * 120), (7, "http://b.org/x", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = new_work_area(spark, "test-archives")
    write_archives(pages.withColumn("captured_at", F.timestamp_seconds(F.lit(9**9) - F.col("page_id"))), folder)
    got = capture_history(spark, folder).collect()
    assert [r.page_id for r in got] == [3, 5, 2, 4, 7, 1, 6]
    for r in got:
        payload = (dict((i, html) for i, _, html in rows)[r.page_id] or "").encode()
        expected = ("revisit", 7) if r.page_id in (1, 4) else ("response", None)
        assert (r.record_type, r.refers_to) == expected
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7])
def test_merge_runs_sorts(runs):
    rnd = random.Random(runs)
    parts = [sorted(rnd.choices(range(20), k=rnd.randrange(9))) for _ in range(runs)]
    assert list(merge_runs(parts, key=lambda x: x)) == sorted(sum(parts, []))


def test_url_lists_apply_as_of_the_fetch_time(spark):
    events = [("ads", "Bad.org", True, 10), ("ads", "bad.org", True, 15), ("ads", "bad.org", False, 20)]
    events += [("ads", "bad.org", True, 30), ("spam", "ok.org/forum/", True, 10), ("spam", None, True, 1), ("spam", "x.org", False, 1)]
    captures = [(1, "http://www.bad.org/a", 9), (2, "http://www.bad.org/a", 10), (3, "http://bad.org", 20)]
    captures += [(4, "https://u@BAD.org:80?q", 31), (5, "http://ok.org/Forum/1", 11), (6, "http://ok.org/", 11), (7, None, 11)]
    captures += [(8, "http://notbad.org/", 12), (9, "http://bad.org", None)]
    listed = spark.createDataFrame(events, "list_name string, entry string, listed boolean, t long")
    seen = spark.createDataFrame(captures, "page_id long, url string, t long")
    got = filter_captures(
        seen.withColumn("fetched_at", F.timestamp_seconds("t")).withColumns({"n_entries": F.lit("x"), "first": F.lit("y")}),
        listed.withColumn("changed_at", F.timestamp_seconds("t")),
    ).collect()
    assert {r.page_id: r.entry for r in got if r.blocked} == {2: "bad.org", 4: "bad.org", 5: "ok.org/forum"}
    assert len(got) == len(captures)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    results = [near_duplicates(none), remove_repeats(none), balanced_shards(_records(none), key="text_key", weight="size"), plan_mix(none), edit_resistance(none)]
    results.append(pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    assert [r.count() for r in results] == [0] * len(results)


def test_cut_passages_leave_whole_words():
    text = "héllo one two three four world \ufffd end"
    data = text.encode()
    at = lambda part: data.index(part.encode())
    # The run starts within "héllo" and ends within "world".
    run = [(at("llo"), at("rld"))]
    assert cut_words(text, run, 4) == "héllo  world \ufffd end"
    assert cut_words(text, run, 5) == text
    assert cut_words(text, [(0, len(data))], 3) == ""
    assert cut_words("a" * 50, [(3, 20)], 1) == "a" * 50


def test_repeated_passages_are_dropped_and_all_else_stays(spark):
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choices("abcdefgh", k=6))
    prose = lambda n: " ".join(word() for _ in range(n))
    long, short = prose(60), prose(45)
    rows = [(n, f"{prose(30)} {long} {prose(20)}\ufffd", "x", "x", "x") for n in range(4)]
    rows += [(n, f"{prose(30)} {short} {prose(20)}", "x", "x", "x") for n in range(4, 8)]
    rows += [(8, None, "x", "x", "x"), (9, "", "x", "x", "x"), (10, long, "x", "x", "x"), (11, prose(3000), "x", "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, left string, record string").repartition(3)
    found = {row.doc_id: row for row in drop_repeated_passages(docs).collect()}
    assert sorted(found) == [*range(10), 11]
    for number, text, *_ in rows:
        if number != 10:
            assert found[number].text == (text.replace(long, "") if number < 4 else text)
            assert tuple(found[number])[2:] == ("x", "x", "x")
