"""Token counts of cut texts against the model on whole texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from strata.llm.token_counts import TokenCounter, count_tokens

SCHEMA = "doc_id long, text string, n_tokens string, part string"


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rnd = random.Random(4)
    letters = ["a", "b", "the", "ing", " ", " ", "  ", "\n", "\t", "▁", "é", "ñ", "中", "<s>", "</s>", "½", "　", "\0", "😀"]
    made = ["".join(rnd.choices(letters, k=rnd.randint(1, 200))) for _ in range(400)]
    return [None, "", " ", "   ", "\n", "a" * 50_000, "word " * 20_000, *made, made[0], made[0]]


def _whole(model_path: str, texts: list[str | None]) -> list[int]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [len(model.encode(text or "")) for text in texts]


@pytest.mark.parametrize("part_chars", [1, 7, 1000])
def test_parts_have_the_tokens_of_the_whole(model_path, texts, part_chars):
    counter = TokenCounter(model_path, part_chars)
    assert counter.count(texts) == _whole(model_path, texts)
    for text in texts[:50]:
        assert "".join(counter.parts(text or "")) == (text or "")
    assert len(counter.parts("word " * 2000)) > 5


def test_counted_table(spark, model_path, texts):
    rows = [(number // 2, text, "x", "x") for number, text in enumerate(texts)]
    found = count_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), model_path, limit=100).collect()
    wanted = [
        (row[0], row[1], len((row[1] or "").encode()), count, count > 100)
        for row, count in zip(rows, _whole(model_path, texts))
    ]
    key = lambda row: (row[0], row[1] or "", row[1] is None)
    assert sorted(((r.doc_id, r.text, r.n_bytes, r.n_tokens, r.over_limit) for r in found), key=key) == sorted(wanted, key=key)
    assert {row.part for row in found} == {"x"}
    assert count_tokens(spark.createDataFrame([], SCHEMA), model_path).count() == 0
