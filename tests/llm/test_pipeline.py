"""Each stage of the corpus pipeline does its work on what the stage before it kept. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.packing import cut_documents, default_tokenizer
from strata.llm.repeated_spans import drop_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents and the result of every stage, by name."""
    rnd = random.Random(11)
    vocabulary = ["".join(rnd.choices("abcdefghilmnorstu", k=rnd.randint(3, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rnd.choices(vocabulary, k=n)).capitalize() + "."
    junk = lambda: "".join(rnd.choices("#$%&@!?0123456789zxqj  ", k=900))
    shared, copied = prose(80), prose(150)
    texts = [prose(rnd.randint(120, 200)) for _ in range(300)]
    texts += [junk() for _ in range(100)]
    texts += [f"{prose(90)} {shared} {prose(90)}" for _ in range(6)]
    texts += [copied] * 5 + [copied.replace(".", f" {word}.") for word in vocabulary[:5]]
    rows = [(n, text, "en", "ab"[n % 2], len(text)) for n, text in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n < 300), 0) for n in range(400) if n % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = {"documents": docs.collect(), "shared": shared, "copied": copied}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        if name != "pack":
            assert result.columns == docs.columns
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        found[name] = docs.collect()
    return found


def test_quality_drops_junk_and_keeps_prose(stages):
    kept = {row.doc_id for row in stages["quality"]}
    junk = set(range(300, 400))
    assert len(kept & junk) <= 3 and len({row.doc_id for row in stages["documents"]} - junk - kept) <= 6


def test_one_of_the_near_duplicates_stays(stages):
    copies = {row.doc_id for row in stages["quality"] if row.doc_id >= 406}
    before = {row.doc_id for row in stages["quality"]}
    after = {row.doc_id for row in stages["near_duplicates"]}
    assert before - after == copies - {min(copies)}


def test_shared_passages_go_and_other_text_stays(stages):
    before = {row.doc_id: row.text for row in stages["near_duplicates"]}
    after = {row.doc_id: row for row in stages["repeated_passages"]}
    assert set(after) == set(before)
    for number, text in before.items():
        assert after[number].text == text.replace(stages["shared"], "")
        assert after[number].n_chars == len(after[number].text)
    assert sum(stages["shared"] in text for text in before.values()) >= 5


def test_mix_takes_whole_documents_to_target(stages):
    before = {row.doc_id: row for row in stages["repeated_passages"]}
    taken, held = Counter(), Counter()
    for row in stages["mix"]:
        assert row == before[row.doc_id]
        taken[row.source] += len(row.text.split())
    for row in before.values():
        held[row.source] += len(row.text.split())
    assert max(Counter(row.doc_id for row in stages["mix"]).values()) <= 2
    # Weights 3 and 1: source a stops at twice its words, b takes the rest of 150 %.
    assert taken["a"] == pytest.approx(min(2 * held["a"], 1.125 * sum(held.values())), rel=0.03)
    assert sum(taken.values()) == pytest.approx(1.5 * sum(held.values()), rel=0.03)


def test_packing_holds_every_piece_once(spark, stages):
    docs = spark.createDataFrame(stages["mix"], SCHEMA)
    pieces = cut_documents(docs, default_tokenizer()).collect()
    packed = stages["pack"]
    assert Counter(tuple(row)[:5] for row in packed) == Counter(map(tuple, pieces))
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_stages_hand_few_texts_at_once_to_python(spark, tmp_path, monkeypatch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.range(0, 3000, 1, 1).withColumnRenamed("id", "doc_id").write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(spark, docs, folder):
        return docs.mapInPandas(lambda batches: (b.head(1).assign(doc_id=len(b)) for b in batches), "doc_id long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    found = [row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(found) == 3000 and max(found) <= 500
    assert spark.conf.get(setting) == before


def test_stages_read_few_texts_at_once(spark, tmp_path, monkeypatch):
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(setting)
    spark.range(0, 3000, 1, 1).withColumnRenamed("id", "doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    seen = []

    def batches(spark, docs, folder):
        scan = docs._jdf.queryExecution().executedPlan().collectLeaves().head()
        read = scan.executeColumnar().count()
        seen.append(read)
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("batches", batches)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 3000
    assert seen[0] >= 3000 / 256
    assert spark.conf.get(setting) == before


def test_quality_stage_alone_hands_few_texts_at_once_to_python(spark, tmp_path, monkeypatch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    size = F.pandas_udf(lambda texts: pd.Series([str(len(texts))] * len(texts)), "string")
    monkeypatch.setattr(
        corpus_pipeline, "score_quality", lambda docs, model: docs.withColumn("text", size("text")).withColumn("score", F.lit(1.0))
    )
    found = [int(row.text) for row in corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).collect()]
    assert len(found) == 3000 and max(found) <= 500
    assert spark.conf.get(setting) == before


def test_repeated_passages_are_cut_once(spark):
    docs = spark.createDataFrame([(1, "one two three " * 40), (2, "four")], "doc_id long, text string")
    plan = drop_repeated_passages(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
