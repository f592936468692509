"""Count the tokens of whole texts with a SentencePiece model.

Only counts leave the Python workers. Texts are encoded in batches of about
equal bytes; long texts are cut first, but only between two characters that no
piece of the vocabulary holds side by side. No merge ever crosses such a
place, so the parts have exactly the tokens of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a part and of a batch.
PART_CHARS = 1 << 14
BATCH_CHARS = 1 << 20
#: Stands before every part but the first, in place of the space that the model puts before a text.
BREAK = "\n"


class TokenCounter:
    """Token counts of texts under a SentencePiece model that leaves its input unchanged.

    Models that rewrite or trim their input cannot be cut this way and are refused.
    """

    def __init__(self, model_path: str, part_chars: int = PART_CHARS) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self._part_chars = part_chars
        pieces = [self._model.id_to_piece(number) for number in range(self._model.vocab_size())]
        self._joined = {piece[at : at + 2] for piece in pieces for at in range(len(piece) - 1)}
        probe = "a  ½ﬁ "
        if any(BREAK in piece for piece in pieces) or self._model.decode(self._model.encode(probe)) != probe:
            raise ValueError(f"{model_path} changes its input before it looks for pieces")
        self._break_tokens = len(self._model.encode(BREAK))

    def parts(self, text: str) -> list[str]:
        """The text, cut where no piece can reach across; a run without such a place stays whole."""
        starts, at = [0], self._part_chars
        while at < len(text):
            if text[at - 1 : at + 1].replace(" ", "▁") in self._joined:
                at += 1
            else:
                starts.append(at)
                at += self._part_chars
        return [text[start:end] for start, end in zip(starts, [*starts[1:], len(text)])]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null text has none."""
        counts = [0] * len(texts)
        owners: list[int] = []
        batch: list[str] = []
        chars = 0

        def encode() -> None:
            for owner, ids in zip(owners, self._model.encode(batch, num_threads=1)):
                counts[owner] += len(ids)
            owners.clear()
            batch.clear()

        for owner, text in enumerate(texts):
            for number, part in enumerate(self.parts(text or "")):
                if number:
                    part = BREAK + part
                    counts[owner] -= self._break_tokens
                owners.append(owner)
                batch.append(part)
                chars += len(part)
                if chars >= BATCH_CHARS:
                    encode()
                    chars = 0
        encode()
        return counts


def token_count(text: Column | str, model_path: str) -> Column:
    """Tokens of a text column without begin, end or other added tokens; 0 for null and empty texts.

    Special tokens written out in a text count as the ordinary text they are.
    A text may be as long as Spark can hold; only a run of characters that the
    vocabulary could join throughout is encoded in one go.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(model_path)
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist()), dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    All other columns and rows stay as they are, repeated rows included;
    columns of those three names are replaced.
    """
    return (
        docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
        .withColumn("n_tokens", token_count("text", model_path))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
