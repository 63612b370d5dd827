"""Quality classifier: which texts read like those a person has approved.

It learns from positives and unlabelled text alone. The positives are documents labelled good; everything else
counts as an unknown blend of good and bad, of which an estimated share, the class prior, is good. Minimising the
non-negative unbiased risk of that blend gives the boundary that labelled negatives would give.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.text import as_bytes

_PAIRS = 512
_SHARES = 8  # steps that each share of a text is cut into, so that a linear model can weigh low and high apart

#: What kind of character a byte belongs to: punctuation and white space stand for themselves.
_KIND = bytes(
    ord("0") if chr(c).isdigit() and c < 128 else ord("A") if 65 <= c <= 90 else ord("a") if c > 127 or 97 <= c <= 122 else c for c in range(256))
_DIMENSIONS = _PAIRS + 3 * (_SHARES + 1)


def features(text: bytes) -> np.ndarray:
    """How often which kinds of characters follow each other in a whole text, and how much it repeats itself."""
    made = np.zeros(_DIMENSIONS, np.float32)
    kinds = np.frombuffer(text.translate(_KIND), np.uint8).astype(np.int64)
    if len(kinds) > 1:
        pairs = np.bincount((kinds[:-1] * 131 + kinds[1:] * 7) % _PAIRS, minlength=_PAIRS)
        made[:_PAIRS] = np.log1p(1000 * pairs / len(kinds)) / 7
    words = text.split()
    if words:
        repeats = sum(map(bytes.__eq__, words, words[1:])) / len(words)
        capitals = np.count_nonzero(kinds == ord("A")) / len(kinds)
        for k, share in enumerate((repeats, len({*words}) / len(words), capitals)):
            made[_PAIRS + k * (_SHARES + 1) + int(share * _SHARES)] = 1
    return made


def fit(rows: np.ndarray, known: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model, the bias last, from feature rows of any documents and of `known` positives.

    The risk on negatives is what unlabelled rows give less the positives' share of it. Where that falls below
    zero the model has begun to fit noise, and the step goes back instead.
    """
    rows, known = (np.hstack([part, np.ones((len(part), 1), np.float32)]) for part in (rows, known))
    weights, speed, scale = np.zeros((3, rows.shape[1]))
    for step in range(1, steps + 1):
        everyone, trusted = _sigmoid(rows @ weights), _sigmoid(known @ weights)
        negative = np.log1p(-everyone.clip(0, 1 - 1e-7)), np.log1p(-trusted.clip(0, 1 - 1e-7))
        down = everyone @ rows / len(rows) - prior * (trusted @ known) / len(known)
        up = prior * ((trusted - 1) @ known) / len(known)
        slope = up + down if prior * negative[1].mean() >= negative[0].mean() else -down
        slope = slope + decay * weights
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        weights = weights - rate * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values.clip(-30, 30)))


def held_out(folds: int = 3) -> Column:
    """Whether a document's label is kept back for tests: one fold of `folds`, by doc_id. Null ids aren't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def score(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, positive_rows: int = 10_000) -> DataFrame:
    """`docs` with held_out, score and predicted, replacing columns of those names.

    `score` is high for texts like those whose `labels.quality` is 1; `predicted` is 1 from a score of 0.5. The
    model is fitted on about `sample_rows` of all documents and about `positive_rows` of the trusted positives, or
    all if they are fewer, so that few labels count in a corpus of any size. Both are chosen by a hash of their ids,
    and never from held-out ones.
    The class prior is the share of good documents among the labelled ones in the fitting folds. It reads the
    text only.

    A document is a trusted positive if all its labels say 1; null labels are ignored. Null and empty texts get a
    score like any other. Without any positives every score is 0.5. An empty table gives an empty table.
    """
    ids = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("good"))
    prior = ids.agg(F.avg(F.col("good").cast("double"))).first()[0] or 0.5
    good = docs.select("doc_id").join(ids.where("good = 1"), "doc_id", "left_semi")
    trusted = good.where(_drawn(positive_rows, good.count())).distinct()
    known = _feature_rows(docs.join(F.broadcast(trusted), "doc_id", "left_semi"))
    weights = np.zeros(_DIMENSIONS + 1)
    if len(known):
        weights = fit(_feature_rows(docs.where(~held_out() & _drawn(sample_rows, docs.count()))), known, min(prior, 0.99))

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array([float(_sigmoid(features(text) @ weights[:-1] + weights[-1])) for text in as_bytes(texts)], pa.float64())

    made = {"held_out", "score", "predicted"}
    kept = docs.select(*(name for name in docs.columns if name.lower() not in made), held_out().alias("held_out"), rate(F.col("text").cast("string")).alias("score"))
    return kept.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _drawn(rows: int, total: int) -> Column:
    """Whether a document is among about `rows` of `total`."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, rows / max(1, total)) * (1 << 30))


def _feature_rows(docs: DataFrame) -> np.ndarray:
    read = F.arrow_udf(lambda texts: pa.array([features(text).tobytes() for text in as_bytes(texts)], pa.binary()), "binary")
    rows = docs.select(read(F.col("text").cast("string")).alias("row")).toArrow()["row"].to_pylist()
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, _DIMENSIONS)
