"""Text quality by the vote of the nearest labelled documents in a latent semantic space.

Every document is compared with every labelled vector, exactly and in blocks; there is no candidate search.
The labelled vectors are a bounded sample, so the broadcast has the same size for any corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.columns import boxed
from logtally.llm.features import WIDTH, ngram_counts, unit_rows
from logtally.llm.samples import sampled_keys

#: Labelled documents for each label, at most; latent dimensions; neighbours that vote.
PER_LABEL, DIMENSIONS, NEIGHBOURS = 2000, 48, 15
#: Documents in a block of cosine products.
BLOCK = 256
#: How much the terms for form weigh beside the letters.
FORM = 0.6


def _form(text: str | None) -> list[float]:
    """Terms for the form of a text: repetition by how well it compresses, repeated neighbours, capitals and signs."""
    text = text or ""
    data, words = text.encode("utf-8", "replace"), text.split()
    n = max(len(words), 1)
    repeats = sum(a == b for a, b in zip(words, words[1:])) / n
    return [
        min(len(zlib.compress(data, 1)) / (len(data) + 20), 1.0),
        repeats,
        len(set(words)) / n,
        sum(map(str.isupper, words)) / n,
        min(sum(map(text.count, "#*$%&|<>!")) / n, 1.0),
    ]


def _terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    return np.log1p(ngram_counts(texts)), np.array([_form(t) for t in texts], np.float32).reshape(len(texts), 5)


@dataclass
class Voters:
    """Labelled vectors and what projects a text into their space. About 1 MB, whatever the corpus."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, texts: list[str | None]) -> np.ndarray:
        letters, form = _terms(texts)
        return unit_rows(np.hstack([unit_rows(letters * self.idf @ self.basis), FORM * (form - 0.5)]))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled documents, from 0 to 1."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        near = self.place(texts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6) ** 8
        return np.clip((weight * self.labels[best]).sum(1) / weight.sum(1), 0, 1)


def fit_voters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label", per_label: int = PER_LABEL) -> Voters:
    """Build the latent space from the texts of at most `per_label` keys of each label in `labels` (`key`, `label`), chosen by a hash.

    Only these texts leave their tasks. Keys without a label are skipped. Without any labelled text every score is 0.5.
    """
    chosen = [sampled_keys(labels.where(F.col(label) == value), key, per_label).withColumn("labelled", F.lit(value)) for value in (0, 1)]
    found = docs.select(key, text).join(F.broadcast(chosen[0].union(chosen[1])), key).select(F.coalesce(text, F.lit("")), "labelled")
    rows = sorted(map(tuple, found.limit(2 * per_label).collect()))
    texts, labels = [r[0] for r in rows], np.array([r[1] for r in rows], np.float32)
    letters, _ = _terms(texts)
    idf = np.log((1 + len(texts)) / (1 + (letters > 0).sum(0))).astype(np.float32) + 0.1
    weighted = unit_rows(letters * idf)
    # Truncated singular value decomposition by subspace iteration from a fixed random start.
    basis = np.random.default_rng(7).standard_normal((WIDTH, min(DIMENSIONS, WIDTH))).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0] if len(texts) else basis
    voters = Voters(idf, basis.astype(np.float32), np.zeros((0, 0), np.float32), labels)
    voters.vectors = voters.place(texts).astype(np.float32)
    return voters


def score_quality(docs: DataFrame, voters: Voters, text: str = "text") -> DataFrame:
    """One row per row of `docs`: the struct `row` with its columns, and `score`, higher for likelier good texts.

    Null and empty texts are scored like any other, as texts without letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = [shared.value.score(texts.iloc[at : at + BLOCK].tolist()) for at in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate(blocks) if blocks else np.zeros(0))

    return boxed(docs).withColumn("score", scored(f"row.`{text}`"))
