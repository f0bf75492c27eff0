"""Quality scores from a regularised quadratic discriminant."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import unused

#: Statistics of a text, all between 0 and 1 before their transformation but
#: for the word length.
FEATURES = ("symbols", "capitals", "digits", "repeats", "unvaried", "marked_words", "word_length", "bars")
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-?()"]] = True
#: Distinct words are counted over stretches of this length, so that long
#: texts don't look monotonous.
STRETCH = 200


def text_statistics(text: str | None) -> list[float]:
    """The features of one text; an empty one has no letters and no variety."""
    raw = (text or "").encode("utf-8", "replace")
    words = (text or "").split()
    if not words:
        return [1.0, 0.0, 0.0, 1.0, 1.0, 1.0, 0.0, 0.0]
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    visible, letters, n = count[33:].sum(), count[LETTER].sum(), len(words)
    varied = sum(len(set(words[i : i + STRETCH])) for i in range(0, n, STRETCH))
    shares = [
        count[SYMBOL].sum() / max(1, visible),
        sum(map(str.isupper, words)) / n,
        count[48:58].sum() / max(1, visible),
        sum(map(str.__eq__, words, words[1:])) / n,
        1 - varied / n,
        sum(not w[-2:].isalnum() and len(w) > 2 and not w[-2].isalnum() for w in words) / n,
    ]
    return [*(math.sqrt(s) for s in shares), math.log1p(letters / n), math.sqrt(min(1.0, count[124] / n))]


@dataclass
class Discriminant:
    """Class means and cached Cholesky factors, inverted."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def fit(counts, means, covariances, shrinkage: float = 0.1) -> "Discriminant":
        """Each class covariance is drawn towards its own diagonal and a small
        multiple of the identity, so that it can always be factored."""
        means, factors, offsets = np.array(means, float), [], []
        for n, cov in zip(counts, covariances):
            cov = (1 - shrinkage) * np.array(cov, float) + shrinkage * np.diag(np.diag(cov)) + 1e-3 * np.eye(len(FEATURES))
            lower = np.linalg.cholesky(cov)
            factors.append(np.linalg.inv(lower))
            offsets.append(math.log(n) - np.log(np.diag(lower)).sum())
        return Discriminant(means, np.array(factors), np.array(offsets))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the second class, from the difference of log densities."""
        logs = [o - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def held_out(id_col: str = "doc_id"):
    """Whether a document's label is set aside for checking scores."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def train(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Discriminant | None:
    """Fit on every labelled document that isn't held out; ``None`` unless
    both classes have at least two."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select(F.col("doc_id").alias("labelled_id"), "quality")
    rows = df.select(F.col(id_col), F.col(text_col).cast("string").alias("text_"))
    key = rows.schema[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([text_statistics(t.as_py()) for t in batch.column(1)]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, np.ascontiguousarray(x.T))], ["doc_id", *FEATURES])

    # Statistics are joined with the labels, not texts: they are far smaller.
    x = rows.mapInArrow(run, f"doc_id {key.dataType.simpleString()}, " + ", ".join(f"{f} double" for f in FEATURES))
    x = x.join(known, F.col("doc_id") == F.col("labelled_id"))
    spread = [F.covar_samp(a, b) for a in FEATURES for b in FEATURES]
    classes = x.groupBy("quality").agg(F.count("*"), *map(F.avg, FEATURES), *spread).orderBy("quality").collect()
    if len(classes) < 2 or min(c[1] for c in classes) < 2:
        return None
    d = len(FEATURES)
    return Discriminant.fit([c[1] for c in classes], [c[2 : 2 + d] for c in classes], [np.reshape(c[2 + d :], (d, d)) for c in classes])


def score_documents(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``df`` with the probability that a document is of good quality.

    Only the text counts. Null and empty texts get the score of a text without
    letters or variety. With fewer than two labelled documents of either class
    every score is 0.5. All rows and columns stay.
    """
    model = train(df, labels, id_col, text_col)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        if model is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts])))

    return df.withColumn(score_col, score(F.col(text_col).cast("string")))


def keep_good_documents(df: DataFrame, labels: DataFrame, least: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that score ``least`` or more."""
    score = unused(df, "quality_score")
    return score_documents(df, labels, id_col, text_col, score).where(F.col(score) >= least).drop(score)
