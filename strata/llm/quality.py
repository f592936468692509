"""Quality scores from compression: a text resembles the examples that help most to compress it.

Two zstandard dictionaries hold labelled examples, one of good and one of bad
documents. A text is cut into pieces, each compressed with either dictionary.
The normalised difference of the two sizes says which examples the text
resembles; a logistic curve, fitted on other labelled documents, turns it into
the probability of a good label. The curve also sees how well the text
compresses at all, because in very repetitive text the difference fades.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1024
LEVEL = 3
#: Bytes of a compressed piece that do not depend on its content.
FRAME_BYTES = 7
#: Score from which a document counts as good.
KEEP_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """All that scoring needs: two dictionaries and the logistic curve's weights."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]


def compressed_sizes(good: bytes, bad: bytes) -> Callable[[str | None], tuple[float, float]]:
    """Function of a whole text: its size difference between the dictionaries, and its compressibility.

    The difference is relative to both sizes and positive where ``good`` helps
    more; compressibility is the logarithm of compressed by plain size. A null
    or empty text gives two zeros.
    """

    def compressor(data: bytes) -> zstandard.ZstdCompressor:
        held = zstandard.ZstdCompressionDict(data.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False)

    by_good, by_bad = compressor(good), compressor(bad)

    def measure(text: str | None) -> tuple[float, float]:
        data = (text or "").encode("utf-8", "surrogatepass")
        if not data:
            return 0.0, 0.0
        with_good = with_bad = 1
        for at in range(0, len(data), PIECE_BYTES):
            piece = data[at : at + PIECE_BYTES]
            with_good += len(by_good.compress(piece)) - FRAME_BYTES
            with_bad += len(by_bad.compress(piece)) - FRAME_BYTES
        both = with_good + with_bad
        return (with_bad - with_good) / both, float(np.log(both / len(data)))

    return measure


def _curve(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights and offset of a logistic curve by Newton's method, lightly regularised."""
    spread = features.std(axis=0) + 1e-9
    rows = np.column_stack([features / spread, np.ones(len(features))])
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = _curve(rows[:, :-1], weights)
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(bend, rows.T @ (labels - p) - 0.1 * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return np.append(weights[:-1] / spread, weights[-1])


def fit_quality(
    docs: DataFrame, labels: DataFrame, per_class: int = 2000, dictionary_bytes: int = 1 << 18
) -> QualityModel:
    """Fit the model on a bounded sample of labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``
    (1 good, 0 bad; rows with another label or a null text are not used). Up to
    ``per_class`` documents of each label fill that label's dictionary of
    ``dictionary_bytes`` with an equal share each, taken from inside the text;
    up to twice as many others, whole, fit the curve. A hash of ``doc_id``
    chooses them, so the same rows give the same model. Without examples every
    text scores 0.5.
    """
    known = labels.where("quality in (0, 1)").select(
        "doc_id", F.col("quality").cast("int").alias("quality"), F.xxhash64("doc_id").alias("draw")
    )
    half = F.pmod("draw", F.lit(2))

    def sample(rows: DataFrame, most: int) -> DataFrame:
        """The texts of at most ``most`` of the labelled rows; so few that they can be broadcast."""
        chosen = rows.orderBy("draw", "doc_id").limit(most)
        return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    dictionaries = []
    for label in (1, 0):
        inside = F.substring("text", (F.length("text") / 3).cast("int") + 1, F.lit(dictionary_bytes // 64))
        rows = sample(known.where((F.col("quality") == label) & (half == 0)), per_class)
        parts = rows.select("doc_id", inside.alias("part")).collect()
        share = max(64, dictionary_bytes // max(1, len(parts)))
        pieces = [row.part.encode("utf-8", "surrogatepass")[:share] for row in sorted(parts)]
        dictionaries.append(b"\n".join(pieces)[:dictionary_bytes])
    size = min(map(len, dictionaries))
    good, bad = (d[:size] for d in dictionaries)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = compressed_sizes(good, bad)
        for batch in batches:
            pairs = np.array([sizes(t) for t in batch["text"]], float).reshape(-1, 2)
            yield pd.DataFrame({"difference": pairs[:, 0], "density": pairs[:, 1], "quality": batch["quality"]})

    fitted = (
        sample(known.where(half == 1), 2 * per_class)
        .select("text", "quality")
        .mapInPandas(measure, "difference double, density double, quality int")
        .toPandas()
        .sort_values(["difference", "density", "quality"])
    )
    if fitted.empty:
        return QualityModel(good, bad, (0.0, 0.0, 0.0))
    weights = fit_logistic(fitted[["difference", "density"]].to_numpy(float), fitted["quality"].to_numpy(float))
    return QualityModel(good, bad, tuple(float(w) for w in weights))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``: the probability that a document is good, from its whole text alone.

    A null or empty text scores what the curve gives without evidence. All
    columns of ``docs`` stay; one named ``score`` is replaced. An empty table
    stays empty.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = compressed_sizes(model.good, model.bad)
        for texts in batches:
            pairs = np.array([sizes(t) for t in texts], float).reshape(-1, 2)
            yield pd.Series(_curve(pairs, np.array(model.weights)))

    return docs.withColumn("score", score("text"))
