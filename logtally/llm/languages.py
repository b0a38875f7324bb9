"""Language identification by error-correcting output codes.

Each language has a codeword. One binary classifier over character n-grams predicts each bit, and the
language whose codeword loses least over all bits wins, so a few wrong bits don't change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from logtally.llm.columns import boxed
from logtally.llm.features import WIDTH, ngram_counts, unit_rows

#: Training documents for each language and in all, at most; every language has at least one.
PER_LANGUAGE, TRAINING = 600, 24000
#: A language is ambiguous if the next one is less than this far behind in score.
MARGIN = 0.1
UNKNOWN = "und"
BLOCK = 256
#: Gradient steps in which the bits are learned.
STEPS = 150


def codewords(n: int) -> np.ndarray:
    """Codewords of -1 and 1 for n languages: all different splits for up to 5 of them, else random ones of 10 log2(n) bits."""
    if n <= 5:
        splits = range(1, 1 << max(n - 1, 0)) if n > 1 else [0]
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(n)], np.float32)
    return np.random.default_rng(n).choice(np.array([-1, 1], np.float32), (n, int(10 * np.log2(n))))


@dataclass
class Codebook:
    """Languages, their codewords, and a linear classifier for each bit."""

    languages: list[str]
    codes: np.ndarray
    idf: np.ndarray
    weights: np.ndarray

    def features(self, texts: list[str | None]) -> np.ndarray:
        x = unit_rows(np.log1p(ngram_counts([(t or "").lower() for t in texts])) * self.idf)
        return np.hstack([x, np.ones((len(x), 1), np.float32)])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1, and whether a second language is about as likely, for each text."""
        known = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        margins = self.features(texts) @ self.weights
        # Logistic loss of every codeword, each bit weighted by how sure its classifier is, up to a part that all codewords share:
        # a wrong bit loses the square of its margin more than a right one.
        gain = (margins * np.abs(margins)) @ self.codes.T / 2
        chance = np.exp(gain - gain.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        ranked = np.sort(chance, axis=1)[:, ::-1]
        best = gain.argmax(1)
        unsure = (ranked[:, 0] - ranked[:, 1] < MARGIN) if len(self.languages) > 1 else np.zeros(len(texts), bool)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, ranked[:, 0], 0.0), unsure & known


def _sample(rows: DataFrame, groups: list[Row], size: int) -> DataFrame:
    """(lang, text): up to `size` rows of each language, those of least `rank`.

    Ranks are hashes, so the least ones of n rows lie in about the first size / n of their range. Rows well beyond it are
    left out before any are moved, but never the first one of a language.
    """
    reach = size + 8 * size**0.5 + 20
    last = [(g.lang, max(g.least, min(int(2**64 * reach / g.n) - 2**63, 2**63 - 1))) for g in groups]
    near = rows.join(F.broadcast(rows.sparkSession.createDataFrame(last, "lang string, last long")), "lang").where("rank <= last")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("rank"))
    return near.select("lang", "text", place.alias("place")).where(F.col("place") <= size).select("lang", "text")


def fit_codebook(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE, training: int = TRAINING) -> Codebook:
    """Learn every language from at most `per_language` of its documents, chosen by a hash of their key.

    The more languages there are, the fewer documents each has, so that all together stay within `training`, but at
    least one. Rows without a language are skipped. The bits are learned together, by gradient steps on the logistic loss.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.xxhash64(key).alias("rank"), F.col(text).alias("text"))
    groups = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min("rank").alias("least")).collect()
    languages = sorted(g.lang for g in groups)
    if not languages:
        return Codebook([], codewords(0), np.zeros(WIDTH, np.float32), np.zeros((WIDTH + 1, 0), np.float32))
    found = sorted(_sample(rows, groups, max(min(per_language, training // len(languages)), 1)).collect())
    places = {name: k for k, name in enumerate(languages)}
    owner, texts = [places[row.lang] for row in found], [row.text for row in found]
    blocks = [slice(at, at + BLOCK) for at in range(0, len(texts), BLOCK)]
    holders = sum((ngram_counts([t.lower() for t in texts[block]]) > 0).sum(0) for block in blocks)
    idf = np.log((1 + len(texts)) / (1 + holders)).astype(np.float32) + 0.1
    book = Codebook(languages, codewords(len(languages)), idf, np.zeros((WIDTH + 1, 0), np.float32))
    x, y = np.empty((len(texts), WIDTH + 1), np.float32), book.codes[owner]
    for block in blocks:
        x[block] = book.features(texts[block])
    weights = np.zeros((x.shape[1], y.shape[1]), np.float32)
    share = (1 / np.bincount(owner, minlength=len(languages)))[owner, None].astype(np.float32) / len(languages)
    for step in range(STEPS):
        slope = x.T @ (share * -y / (1 + np.exp(np.clip(y * (x @ weights), -30, 30))))
        # Ever shorter steps, as long ones never settle with many languages.
        weights -= 60 * (1 - step / STEPS) * (slope + 1e-5 * weights)
    book.weights = weights.astype(np.float32)
    return book


def identify_language(docs: DataFrame, codebook: Codebook, text: str = "text") -> DataFrame:
    """One row per row of `docs`: the struct `row` with its columns, `lang_pred`, `score` and `ambiguous`.

    Texts that are null or have no letter get `und` and a score of 0, and are not ambiguous.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codebook)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [shared.value.predict(texts.iloc[at : at + BLOCK].tolist()) for at in range(0, len(texts), BLOCK)]
            yield pd.DataFrame({
                "lang_pred": [name for names, _, _ in parts for name in names],
                "score": np.concatenate([s for _, s, _ in parts] or [np.zeros(0)]),
                "ambiguous": np.concatenate([a for _, _, a in parts] or [np.zeros(0, bool)]),
            })

    return boxed(docs).withColumn("p", predicted.asNondeterministic()(f"row.`{text}`")).select("row", "p.*")
