"""Hashed character n-gram counts of texts, as numpy matrices for the classifiers."""

from __future__ import annotations

import numpy as np

#: Columns of a count matrix.
WIDTH = 4096
#: Bytes that are hashed at a time, so that the longest text needs no more memory than this many.
CHUNK = 1 << 20


def ngram_counts(texts: list[str | None], n: int = 3) -> np.ndarray:
    """Counts of the hashed byte n-grams (n up to 4) of each whole text; a null text counts as an empty one."""
    counts = np.zeros((len(texts), WIDTH), np.float32)
    for row, text in zip(counts, texts):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        for at in range(0, len(data) - n + 1, CHUNK):
            part = data[at : at + CHUNK + n - 1].astype(np.uint32)
            m = len(part) - n + 1
            code = part[:m].copy()
            for k in range(1, n):
                code |= part[k : k + m] << np.uint32(8 * k)
            code *= np.uint32(2654435761)
            code >>= np.uint32(20)
            row += np.bincount(code, minlength=WIDTH)
    return counts


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
