"""Near-duplicate documents by SimHash, compared exactly tile by tile.

A fingerprint's bits are cut into four parts. Fingerprints with equal bit counts in all four parts form a tile.
Two fingerprints within a radius can't differ by more than it in the sum of these counts, so every other pair of
tiles is skipped, and the rest are compared with exclusive-or and bit counts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.columns import boxed
from logtally.llm.components import connected_components

WORDS, RADIUS = 3, 2
#: Parts of a fingerprint, and a number over any bit count of one part plus or minus a radius of up to 16.
PARTS, FIELD = 4, 64
#: Numbers set aside for the cells of a tile.
CELLS = 1 << 32
#: Fingerprints on each side of one comparison in numpy.
SIDE = 2048
#: Visitors of a tile that one task compares with it, about; more are dealt to several tasks.
VISITORS = 1 << 16
#: Shingles whose bits are counted at a time.
CHUNK = 1 << 16


def simhash(text: str | None, words: int = WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a signed number.

    Words are lower-cased (A-Z) and split at ASCII white space. A text with fewer words is one shingle;
    null, empty and blank texts give 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(sizes + 1) - 1
    n = max(len(tokens) - words + 1, 1)
    starts, stops = (ends - sizes)[:n].tolist(), ends[-n:].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at : at + CHUNK], stops[at : at + CHUNK])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def with_simhash(docs: DataFrame, text: str = "text", words: int = WORDS) -> DataFrame:
    """One row per row of `docs`: the struct `row` with its columns, and `fingerprint`, a signed 64-bit number."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: simhash(text, words)).astype("int64")

    return boxed(docs).withColumn("fingerprint", hashed.asNondeterministic()(f"row.`{text}`"))


def _tile(fingerprint: Column) -> Column:
    """Bit counts of the four parts of 16 bits, in one number."""
    counts = [F.bit_count(F.shiftrightunsigned(fingerprint, 16 * k).bitwiseAND(F.lit(0xFFFF))) * F.lit(FIELD**k) for k in range(PARTS)]
    return sum(counts[1:], counts[0].cast("long"))


def _steps(radius: int) -> list[int]:
    """Steps from a tile to those whose counts differ by at most the radius in all; of a step and its way back, one."""
    within = [step for step in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, step)) <= radius]
    return [sum(d * FIELD**k for k, d in enumerate(step)) for step in within if step >= tuple(-d for d in step)]


def _links(tile: np.ndarray, visitors: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Rows (a, b) that connect the fingerprints within the radius: in each block, one row for each that has a match."""
    for i in range(0, len(visitors), SIDE):
        for j in range(0, len(tile), SIDE):
            a, b = visitors[i : i + SIDE], tile[j : j + SIDE]
            near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
            if not near.any():
                continue
            # The smallest index that matches lead to, for each fingerprint of the block.
            label = np.arange(len(a) + len(b))
            rows, cols = np.nonzero(near)
            cols = cols + len(a)
            while True:
                least = np.minimum(label[rows], label[cols])
                before = label.copy()
                np.minimum.at(label, rows, least)
                np.minimum.at(label, cols, least)
                label = label[label]
                if (before == label).all():
                    break
            both = np.concatenate([a, b])
            used = np.unique(np.concatenate([rows, cols]))
            yield np.stack([both[used], both[label[used]]], 1)


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of the column `fingerprint` that differ in at most `radius` bits.

    Groups of near fingerprints are linked through one member for each comparison, not pair by pair.
    """
    tiles = fingerprints.select("fingerprint").distinct().withColumn("tile", _tile(F.col("fingerprint")))
    near = F.explode(F.array(*[F.col("tile") + F.lit(step) for step in _steps(radius)])).alias("tile")
    # There are at most 17 ** PARTS tiles. A busy one is dealt to several cells: its own fingerprints to each, its visitors to one.
    counts = tiles.groupBy("tile").agg(F.count(F.lit(1)).alias("n")).select(near, "n").groupBy("tile").agg(F.ceil(F.sum("n") / VISITORS).cast("int").alias("cells"))
    cells = F.broadcast(counts)
    first = F.col("tile") * CELLS
    visits = tiles.select("fingerprint", near).join(cells, "tile").select("fingerprint", (first + F.pmod(F.hash("fingerprint"), "cells")).alias("tile"), F.lit(1).alias("visits"))
    own = tiles.join(cells, "tile").select("fingerprint", F.explode(F.sequence(first, first + F.col("cells") - 1)).alias("tile"), F.lit(0).alias("visits"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by tile, its own fingerprints first; these are kept while its visitors stream by."""
        current, members = None, []
        for batch in batches:
            keys, visiting, values = batch["tile"].to_numpy(), batch["visits"].to_numpy(), batch["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (visiting[1:] != visiting[:-1])) + 1
            found = []
            for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
                if lo == hi:
                    continue
                if keys[lo] != current:
                    current, members = keys[lo], []
                if not visiting[lo]:
                    members.append(values[lo:hi])
                elif members:
                    members = [np.concatenate(members)]
                    found += _links(members[0], values[lo:hi], radius)
            if found:
                links = np.unique(np.concatenate(found), axis=0).view(np.int64)
                links = links[links[:, 0] != links[:, 1]]
                yield pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    dealt = own.union(visits).repartition("tile").sortWithinPartitions("tile", "visits")
    return dealt.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """(`key`, fingerprint, component_id) for every row of `docs`; component_id is the smallest key it is linked to.

    Documents are linked if their fingerprints differ in at most `radius` bits, and through others that are.
    Texts without words have fingerprint 0 and are linked like any other. Repeated rows stay repeated;
    an empty table gives an empty result.
    """
    hashed = with_simhash(docs.select(key, text), text, words).select(F.col(f"row.`{key}`").alias(key), "fingerprint").checkpoint()
    prints = hashed.groupBy("fingerprint").agg(F.min(key).alias("least"))
    groups = connected_components(near_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    joined = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    return hashed.join(joined.join(least, "component").select("fingerprint", "component_id"), "fingerprint")
