"""Removal of long passages that occur earlier in the collection, by hashes of passages at sparse places.

Every window of 100 bytes elects one of its 16-byte grams, the one of least hash, and equal windows elect the same.
The passage around each gram is hashed, and a task keeps its hashes sorted in a family of arrays of geometric sizes, so
that it passes on one place for each passage that it repeats. Grouping all tasks' places by these hashes finds the
passages that repeat whole. Where only part of a passage repeats, its bytes follow, and its single windows are hashed and
grouped. The arrays last as long as their task: every run looks at the whole collection.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Bytes of a passage that counts as repeated, and of the grams that windows elect.
LENGTH, GRAM = 100, 16
#: Two windows that share their gram agree on at least this many bytes on one side of it.
SIDE = (LENGTH - GRAM) // 2
#: Windows that are looked at together; local positions take the low 24 bits of a sort key.
CHUNK, LOW = 1 << 20, np.uint64((1 << 24) - 1)
#: Places in a new batch of a family.
BATCH = 1 << 17
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
PLACES = "gram long, passage long, left int, right int, doc long, start long, stop long, at long, later boolean"
#: Windows that start within so many bytes, counted from their gram, are dealt out as one stretch of text.
STEP = 17
#: `core` names the bytes that all windows of a stretch share, and `start` is its place in the document.
STRETCHES = "core long, doc long, start long, data binary"


def elected(data: bytes) -> Iterator[tuple[int, int, int, int]]:
    """(gram, place, start, stop): the windows from start to before stop that elected the gram at this place."""
    for base in range(0, len(data) - LENGTH + 1, CHUNK):
        part = np.frombuffer(data, np.uint8, min(CHUNK + LENGTH - 1, len(data) - base), base)
        n = len(part) - GRAM + 1
        words = np.lib.stride_tricks.as_strided(part[:8].view("<u8"), (len(part) - 7,), (1,))
        hashes = words[:n] * MIX[0]
        hashes ^= words[8 : 8 + n] * MIX[1] + (hashes >> np.uint64(29))
        hashes *= MIX[0]
        hashes ^= hashes >> np.uint64(32)
        hashes *= MIX[1]
        least = (hashes & ~LOW) | np.arange(n, dtype=np.uint64)
        span, reach = 1, LENGTH - GRAM + 1
        while 2 * span <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if reach > span:
            least = np.minimum(least[: span - reach], least[reach - span :])
        starts = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
        stops = np.append(starts[1:], len(least))
        places = (least[starts] & LOW).astype(np.int64)
        yield from zip(hashes[places].view(np.int64).tolist(), (places + base).tolist(), (starts + base).tolist(), (stops + base).tolist())


class Family:
    """Sorted arrays of passages and their earliest places, each at least twice as large as the next."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, passages: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Take a batch; tells which of its places repeat one that starts earlier."""
        order = np.lexsort((starts, docs, passages))
        p, d, s = passages[order], docs[order], starts[order]
        opens = np.r_[True, p[1:] != p[:-1]][: len(p)]
        first = np.flatnonzero(opens)[np.cumsum(opens) - 1]
        later = (d > d[first]) | (s > s[first])
        for known, docs_, starts_ in self.levels:
            at = np.minimum(np.searchsorted(known, p), len(known) - 1)
            later |= (known[at] == p) & ((docs_[at] < d) | (docs_[at] == d) & (starts_[at] < s))
        new = opens & ~later
        if new.any():
            self.levels.append((p[new], d[new], s[new]))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) > len(self.levels[-2][0]):
            both = [np.concatenate(pair) for pair in zip(self.levels.pop(), self.levels.pop())]
            order = np.lexsort((both[2], both[1], both[0]))
            order = order[np.r_[True, np.diff(both[0][order]) != 0]]
            self.levels.append(tuple(column[order] for column in both))
        found = np.empty(len(order := np.lexsort((starts, docs, passages))), bool)
        found[order] = later
        return found


def _places(batches: Iterator[list[tuple[int, ...]]]) -> Iterator[pd.DataFrame]:
    """Rows of PLACES: one for each run of repeats that a task can tell, and the places that it can't."""
    family, waiting = Family(), []

    def settle() -> pd.DataFrame:
        gram, passage, left, right, doc, start, stop, at = np.array(waiting, np.int64).reshape(-1, 8).T
        waiting.clear()
        later = family.add(passage, doc, start)
        # Repeats that follow each other in a document become one row, dealt by document.
        joins = np.r_[False, later[1:] & later[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == stop[:-1])][: len(doc)]
        opens = np.flatnonzero(~joins)
        ends = np.r_[opens[1:], len(doc)][: len(opens)] - 1
        alone = later[opens]
        key = np.where(alone, doc[opens] * np.int64(0x9E3779B97F4A7C1) + start[opens], gram[opens])
        return pd.DataFrame({"gram": key, "passage": passage[opens], "left": left[opens].astype(np.int32), "right": right[opens].astype(np.int32), "doc": doc[opens], "start": start[opens], "stop": stop[ends], "at": at[opens], "later": alone})

    for rows in batches:
        waiting += rows
        if len(waiting) >= BATCH:
            yield settle()
    if waiting:
        yield settle()


def _settled(places: DataFrame) -> DataFrame:
    """The places that repeat an earlier one (`later`), and those that others resemble only in part.

    A window reaches `SIDE` bytes to the left of its gram or else to the right, so it can only repeat where another
    passage has the same text on that side: start and stop leave out the windows that can't.
    """
    dealt = places.repartition("gram")
    earliest = F.first(F.struct("doc", "start")).over(Window.partitionBy("gram", "passage").orderBy("doc", "start"))

    def differ(side: str) -> Column:
        group = Window.partitionBy("gram", side)
        return F.min("passage").over(group) != F.max("passage").over(group)

    told = dealt.withColumn("later", F.col("later") | (F.struct("doc", "start") > earliest))
    told = told.withColumn("on_left", F.col("later") | differ("left")).withColumn("on_right", F.col("later") | differ("right"))
    middle = F.col("at") - SIDE + 1
    start = F.when(F.col("on_left"), F.col("start")).otherwise(F.greatest("start", middle))
    stop = F.when(F.col("on_right"), F.col("stop")).otherwise(F.least("stop", middle))
    return told.select("doc", start.alias("start"), stop.alias("stop"), "at", "later").where("start < stop").checkpoint()


def _repeated_parts(stretches: DataFrame) -> DataFrame:
    """(doc, start, stop): the runs of windows in these stretches that also start earlier. Equal windows have equal cores."""
    each = stretches.repartition("core").select("*", F.explode(F.sequence(F.lit(0), F.length("data") - LENGTH)).alias("skip"))
    each = each.select("core", "doc", "start", (F.col("start") + F.col("skip")).alias("at"), F.xxhash64(F.substring("data", F.col("skip") + 1, F.lit(LENGTH))).alias("window"))
    earliest = F.first(F.struct("doc", "at")).over(Window.partitionBy("core", "window").orderBy("doc", "at"))
    later = each.withColumn("earliest", earliest).where(F.struct("doc", "at") > F.col("earliest"))
    found = later.groupBy("core", "doc", "start").agg(F.sort_array(F.collect_list("at")).alias("at"))
    opens = F.filter("at", lambda at, i: ~F.get("at", i - 1).eqNullSafe(at - 1))
    ends = F.filter("at", lambda at, i: ~F.get("at", i + 1).eqNullSafe(at + 1))
    return found.select("doc", F.inline(F.arrays_zip(opens.alias("start"), F.transform(ends, lambda at: at + 1).alias("stop"))))


@F.pandas_udf(BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    """Compressed UTF-8 bytes, as texts are dealt out twice."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return texts.map(lambda text: pack((text or "").encode("utf-8", "replace")))


def _spans(places: DataFrame, *columns: str) -> DataFrame:
    return places.groupBy("doc").agg(F.collect_list(F.struct("start", "stop", *columns)).alias("spans"))


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, spans): for documents that repeat earlier passages, where windows that occur earlier start, as [start, stop) in bytes.

    Earlier means a smaller key, or the same document further left. `key` must be an integer; rows without a key are not looked at.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[list[tuple[int, ...]]]:
            for batch in batches:
                for doc, value in zip(batch["doc"], batch["text"]):
                    data = (value or "").encode("utf-8", "replace")
                    yield [
                        (
                            gram, xxhash.xxh64_intdigest(data[a : b + LENGTH - 1]) - (1 << 63),
                            xxhash.xxh32_intdigest(data[max(at - SIDE, 0) : at]) & 0xFFFF, xxhash.xxh32_intdigest(data[at + GRAM : at + GRAM + SIDE]) & 0xFFFF,
                            doc, a, b, at,
                        )
                        for gram, at, a, b in elected(data)
                    ]

        yield from _places(rows())

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple[int, int, int, bytes]]:
            unpack = zstandard.ZstdDecompressor().decompress
            for batch in batches:
                for doc, value, spans in zip(batch["doc"], batch["packed"], batch["spans"]):
                    data = unpack(value)
                    for span in spans:
                        for last in range(span["at"], span["start"] - 1, -STEP):
                            a, b = max(span["start"], last - STEP + 1), min(span["stop"], last + 1)
                            if a < b:
                                core = xxhash.xxh64_intdigest(data[last : last - STEP + 1 + LENGTH]) - (1 << 63)
                                yield core, doc, a, data[a : b + LENGTH - 1]

        for some in batched(rows(), BATCH >> 3):
            yield pd.DataFrame(some, columns=["core", "doc", "start", "data"])

    whole = _settled(texts.mapInPandas(passages, PLACES))
    parts = texts.select("doc", _packed("text").alias("packed")).join(_spans(whole.where("NOT later"), "at"), "doc").mapInPandas(stretches, STRETCHES)
    return _spans(whole.where("later").select("doc", "start", "stop").union(_repeated_parts(parts)))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: the struct `row` with its other columns, `kept` (the text's remaining bytes), n_bytes, n_removed and n_spans.

    A byte goes if a passage of 100 bytes that covers it also starts earlier in the collection. Null texts count
    as empty, texts under 100 bytes stay whole, and so do rows without a key. Rows that repeat a key are one document.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(packed: pd.Series, spans: pd.Series) -> pd.DataFrame:
        unpack, rows = zstandard.ZstdDecompressor().decompress, []
        for value, found in zip(packed, spans):
            data = unpack(value)
            kept, runs, removed = [], 0, 0
            end = -1
            for start, stop in sorted((s["start"], s["stop"] + LENGTH - 1) for s in (found if found is not None else ())):
                if start > end:
                    runs += 1
                    kept.append(data[max(end, 0) : start])
                    end = start
                removed += max(stop - end, 0)
                end = max(end, stop)
            kept.append(data[max(end, 0) :])
            rows.append((b"".join(kept), len(data), removed, runs))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != text])
    packed = docs.select(others.alias("row"), _packed(text).alias("packed"))
    joined = packed.join(repeated_windows(docs, key, text), F.col(f"row.`{key}`") == F.col("doc"), "left")
    return joined.select("row", cut.asNondeterministic()("packed", "spans").alias("c")).select("row", "c.*")
