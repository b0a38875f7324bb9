"""Hard negatives for contrastive training, by exact integer scores in a residue number system.

Vectors are rounded to integers, and a score is the inner product of two of them. The component matrices are multiplied
modulo several small primes in float32, where every sum stays exact, and the Chinese remainder theorem gives the signed
scores. A first pass over all rows finds the positives of each query, a second one the negatives that score close to them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.session import shared_dir

#: Integer steps in a component of 1.
SCALE = 256
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
#: Products of two residues that a float32 adds up exactly.
DEPTH = (1 << 24) // (PRIMES[0] // 2) ** 2
#: Vectors longer than this are left out: their scores may not fit 64 bits.
LONGEST = float(1 << 22)
#: Queries that are broadcast together, at most; they are compared with every row in one scan.
BLOCK = 1 << 14
#: Queries and rows in one matrix product.
TILE, ROWS = 256, 4096
#: Score and id that stand for no row.
NONE, LAST = -(1 << 62), (1 << 63) - 1
FOUND = "query long, slot int, anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    """The matrix modulo a prime, as numbers of least size."""
    return ((matrix + prime // 2) % prime - prime // 2).astype(np.float32)


def product_modulo(a: np.ndarray, b: np.ndarray, prime: int) -> np.ndarray:
    """a times b transposed, modulo the prime; both hold residues."""
    total = np.zeros((len(a), len(b)), np.int64)
    for at in range(0, a.shape[1], DEPTH):
        total += (a[:, at : at + DEPTH] @ b[:, at : at + DEPTH].T).astype(np.int64)
    return total % prime


def recombined(parts: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """The signed numbers that have these residues, digit by digit in mixed radix; each is under half the primes' product."""
    digits = []
    for k, prime in enumerate(primes):
        digits.append((parts[k] + prime // 2) % prime - prime // 2)
        parts[k + 1 :] = [(part - digits[k]) * pow(prime, -1, other) % other for part, other in zip(parts[k + 1 :], primes[k + 1 :])]
    total = digits[-1]
    for digit, prime in zip(digits[-2::-1], primes[-2::-1]):
        total = total * prime + digit
    return total


def primes_for(bound: float) -> tuple[int, ...]:
    """The fewest primes that tell all numbers from -bound to bound apart."""
    return next(PRIMES[:n] for n in range(1, len(PRIMES) + 1) if prod(PRIMES[:n]) > 2.001 * bound + 2)


def rounded(vectors: pd.Series | list, width: int) -> np.ndarray:
    """One row of `width` integers for each vector; shorter ones end in zeros, longer ones are cut."""
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector[:width]
    return np.floor(SCALE * matrix).astype(np.int64)


def longest(matrix: np.ndarray) -> float:
    return float(np.sqrt((matrix.astype(float) ** 2).sum(1).max(initial=0)))


@dataclass
class Queries:
    """A block of query rows and, once found, their positives, five numbers or so for each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: list[list[tuple[int, int]]] = field(default_factory=list)

    @cached_property
    def residues(self) -> dict[int, np.ndarray]:
        return {prime: residues(self.vectors, prime) for prime in PRIMES}

    def tiles(self, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Exact scores of the rows for some queries at a time. By Cauchy and Schwarz, no score exceeds the product of both lengths."""
        primes = primes_for(longest(self.vectors) * longest(rows))
        parts = [residues(rows, prime) for prime in primes]
        for at in range(0, len(self.ids), TILE):
            some = slice(at, at + TILE)
            yield some, recombined([product_modulo(self.residues[prime][some], part, prime) for prime, part in zip(primes, parts)], primes)


class Best:
    """The best rows of each query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, size: int):
        self.scores, self.ids = np.full((queries, size), NONE), np.full((queries, size), LAST)

    def offer(self, some: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Look at more rows for some queries; the score NONE marks rows that don't count."""
        own, held = self.scores[some], self.ids[some]
        n, size = own.shape
        better = (scores > own[:, -1:]) | (scores == own[:, -1:]) & (ids < held[:, -1:])
        better &= scores > NONE
        if len(ids) > size:
            better &= scores >= np.partition(scores, len(ids) - size, axis=1)[:, [len(ids) - size]]
        query, row = np.nonzero(better)
        if not len(query):
            return
        query = np.concatenate([query, np.repeat(np.arange(n), size)])
        scores, ids = np.concatenate([scores[better], own.ravel()]), np.concatenate([ids[row], held.ravel()])
        order = np.lexsort((ids, -scores, query))
        kept = order[np.searchsorted(query[order], np.arange(n))[:, None] + np.arange(size)]
        self.scores[some], self.ids[some] = scores[kept], ids[kept]


def _batches(frames: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for frame in frames:
        for at in range(0, len(frame), ROWS):
            part = frame.iloc[at : at + ROWS]
            yield part["id"].to_numpy(), part["label"].to_numpy(), rounded(part["vector"], width)


def _first(rows: DataFrame, by: list[str], score: str, key: str, n: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), key))
    return rows.withColumn("rank", place.cast("int")).where(F.col("rank") <= n)


def _mined(rows: DataFrame, queries: Queries, positives: int, negatives: int, between: tuple[int, int]) -> DataFrame:
    context, width = rows.sparkSession.sparkContext, queries.vectors.shape[1]
    shared = context.broadcast(queries)

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best rows of each query's own label."""
        q, best = shared.value, Best(len(shared.value.ids), positives)
        for ids, labels, matrix in _batches(frames, width):
            for some, scores in q.tiles(matrix):
                wanted = (q.labels[some, None] == labels) & (q.ids[some, None] != ids)
                best.offer(some, np.where(wanted, scores, NONE), ids)
        at, slot = np.nonzero(best.scores > NONE)
        yield pd.DataFrame({"query": at, "id": best.ids[at, slot], "score": best.scores[at, slot]})

    queries.positives = [[] for _ in queries.ids]
    chosen = _first(rows.mapInPandas(near, "query long, id long, score long"), ["query"], "score", "id", positives)
    for row in sorted(chosen.collect(), key=lambda row: row["rank"]):
        queries.positives[row.query].append((row.id, row.score))
    known = context.broadcast(queries)

    def hard(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each query and positive, the best rows of other labels whose score lies in the range."""
        q = known.value
        found = [Best(len(q.ids), negatives) for _ in range(positives)]
        # A missing positive has an empty range.
        least = np.array([[-(-between[0] * p[k][1] // 100) if k < len(p) else 1 for p in q.positives] for k in range(positives)])
        most = np.array([[between[1] * p[k][1] // 100 if k < len(p) else 0 for p in q.positives] for k in range(positives)])
        for ids, labels, matrix in _batches(frames, width):
            for some, scores in q.tiles(matrix):
                other = q.labels[some, None] != labels
                for k, best in enumerate(found):
                    wanted = other & (scores >= least[k, some, None]) & (scores <= most[k, some, None])
                    best.offer(some, np.where(wanted, scores, NONE), ids)
        for k, best in enumerate(found):
            at, slot = np.nonzero(best.scores > NONE)
            pairs = np.array([q.positives[query][k] for query in at], np.int64).reshape(-1, 2)
            yield pd.DataFrame({
                "query": at, "slot": np.int32(k), "anchor_id": q.ids[at], "positive_id": pairs[:, 0], "positive_score": pairs[:, 1],
                "negative_id": best.ids[at, slot], "negative_score": best.scores[at, slot],
            })

    return _first(rows.mapInPandas(hard, FOUND), ["query", "slot"], "negative_score", "negative_id", negatives).drop("query", "slot")


def mine_hard_negatives(
    rows: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, between: tuple[int, int] = (30, 90), block: int = BLOCK,
) -> DataFrame:
    """(anchor_id, positive_id, positive_score, negative_id, negative_score, rank) for the rows that fulfil `queries`.

    A query's positives are the other rows of its label that score highest. For each, the highest-scoring rows of other
    labels follow whose score lies between the two percentages of the positive's score. Equal scores go by smaller id.

    Rows without an id, label or vector take no part, nor do vectors with a null or infinite component or longer than
    LONGEST. A shorter vector counts as filled up with zeros. Repeated rows are rows of their own, but no row is compared
    with its own id. Labels are compared as they are. Without queries the result is empty. It is kept under the shared folder.
    """
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    whole = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (length < LONGEST**2))
    kept = whole.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    asked = whole.where(queries).select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    blocks = -(-asked.count() // block)
    folder = f"{shared_dir(rows.sparkSession)}/hard-negatives-{uuid.uuid4().hex}"
    if not blocks:
        return rows.sparkSession.createDataFrame([], FOUND + ", rank int").drop("query", "slot")
    # Rows are dealt out one by one, so no block is larger than the others.
    dealt = asked.repartition(blocks).withColumn("block", F.spark_partition_id()).checkpoint()
    for number in range(blocks):
        some = dealt.where(F.col("block") == number).toPandas()
        width = int(some["vector"].map(len).max()) if len(some) else 0
        if width:
            found = Queries(some["id"].to_numpy(), some["label"].to_numpy(), rounded(some["vector"], width))
            _mined(kept, found, positives, negatives, between).write.parquet(f"{folder}/block={number}")
    return rows.sparkSession.read.schema(FOUND + ", rank int").parquet(f"{folder}/*").drop("query", "slot")
