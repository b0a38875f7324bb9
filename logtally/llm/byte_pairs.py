"""Byte-pair encoding and decoding by Spark's higher-order functions.

Each block of documents is cut into the pieces of a split pattern, and only its distinct pieces are encoded: the tokens
that occur in a piece are looked up in a literal map of ranks, and a fold over them, lowest rank first, merges their
parts wherever these stand side by side. Decoding joins the bytes of each id.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.columns import let, literal

#: Hash slots of the rank map, so that a look-up takes the same time for any vocabulary.
SLOTS = 1 << 16
#: Documents whose distinct pieces are encoded together, at most.
BLOCK = 4000


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with one base64-coded token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _slots(ranks: dict[bytes, int]) -> list[dict[str, int]]:
    slots: list[dict[str, int]] = [{} for _ in range(SLOTS)]
    for token, rank in ranks.items():
        slots[xxhash.xxh64_intdigest(token, 42) % SLOTS][token.hex().upper()] = rank
    return slots


def merges(ranks: dict[bytes, int]) -> list[str]:
    """For each rank the two tokens that merge into its token, as `<rank><rank>`; empty text if no merge leads to it.

    A token's parts must have lower ranks than the token, as in any vocabulary that was learned merge by merge.
    """
    found = [""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            known = [(ranks[pair], k) for k in range(len(parts) - 1) if (pair := parts[k] + parts[k + 1]) in ranks]
            if not known:
                break
            k = min(known)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        if len(parts) == 2:
            left, right = ranks[parts[0]], ranks[parts[1]]
            if max(left, right) >= rank:
                raise ValueError(f"token {token!r} of rank {rank} has a part of higher rank")
            found[rank] = f"<{left}><{right}>"
    return found


def merged(piece: Column, slots: Column, pairs: Column, sizes: Column) -> Column:
    """The ids of one piece of binary text.

    `slots` are the ranks by hash, `pairs` the merges by rank, and `sizes` the lengths that tokens have, ascending from 1.
    """

    def rank(token: Column) -> Column:
        return F.element_at(F.get(slots, F.pmod(F.xxhash64(token), F.lit(SLOTS)).cast("int")), F.hex(token))

    def starting(at: Column) -> Column:
        """The ranks of all tokens that start here, the single byte first."""
        return F.array_compact(F.transform(F.slice(sizes, 1, F.length(piece) - at + 1), lambda size: rank(F.substr(piece, at, size))))

    def boxed(rank: Column) -> Column:
        return F.concat(F.lit("<"), rank.cast("string"), F.lit(">"))

    def fold(tokens: Column) -> Column:
        single = F.array_join(F.transform(tokens, lambda here: boxed(F.get(here, F.lit(0)))), "")
        # A merge only makes pairs of higher rank, so one pass in the order of ranks does them all.
        longer = F.sort_array(F.array_distinct(F.flatten(F.transform(tokens, lambda here: F.slice(here, 2, F.size(here))))))
        done = F.aggregate(longer, single, lambda text, rank: F.replace(text, F.get(pairs, rank), boxed(rank)))
        return F.transform(F.split(F.btrim(done, F.lit("<>")), "><"), lambda number: number.cast("int"))

    tokens = F.transform(F.sequence(F.lit(1), F.length(piece)), starting)
    return let(rank(piece), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(let(tokens, fold)))


def _arrays(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per array."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()), pa.array(np.concatenate([*values, np.zeros(0, int)]), kind))


def encode(docs: DataFrame, ranks_file: str, pattern: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(`key`, ids, packed) for every row of `docs`; null and empty texts have no ids.

    `ids` is an array, and `packed` holds the same ids as little-endian unsigned 32-bit numbers.

    Each match of `pattern` is encoded by itself and no text is a special token, as the tiktoken library does.
    The pattern may take one space into the piece that follows it, but no other white space.
    """
    ranks = read_ranks(ranks_file)
    kind = docs.schema[key].dataType.simpleString()
    find = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per batch: the keys, each text as places in a list of distinct pieces, and that list."""
        for batch in (batch.slice(at, BLOCK) for batch in batches for at in range(0, len(batch), BLOCK)):
            places: dict[str, int] = {}
            words: dict[str, bytes | None] = {}

            def placed(pieces: list[str]) -> bytes:
                return np.array([places.setdefault(piece, len(places)) for piece in pieces], "<i4").tobytes()

            found = []
            for value in batch.column(1).to_pylist():
                first, *rest = (value or "").split(" ")
                # A word between single spaces is cut alike everywhere; where white space meets a space, cut the whole text.
                for word in rest:
                    if word not in words:
                        words[word] = placed(find(" " + word)) if word and not word[-1].isspace() else None
                parts = [words[word] for word in rest]
                simple = None not in parts and not (rest and (not first or first[-1].isspace()))
                found.append(placed(find(first)) + b"".join(parts) if simple else placed(find(value)))
            order = pa.array(found, pa.binary())
            pieces = pa.array([piece.encode() for piece in places], pa.binary())
            one = pa.array([0, len(found)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(one, batch.column(0)), pa.ListArray.from_arrays(one, order), pa.ListArray.from_arrays(pa.array([0, len(pieces)], pa.int32()), pieces)],
                ["keys", "texts", "pieces"],
            )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of each text, from those of its pieces."""
        for batch in batches:
            for row in range(len(batch)):
                keys, texts, ids = (batch.column(k)[row].values for k in range(3))
                sizes = np.diff(ids.offsets.to_numpy()).astype(np.int64)
                flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                starts = np.cumsum(sizes) - sizes
                for at in range(0, len(keys), 500):
                    found = []
                    for data in texts.slice(at, 500).to_pylist():
                        order = np.frombuffer(data, "<i4")
                        n = sizes[order]
                        # Positions of each piece's ids, one run after another.
                        found.append(flat[np.repeat(starts[order] - (np.cumsum(n) - n), n) + np.arange(n.sum())])
                    packed = pa.array([part.astype("<u4").tobytes() for part in found], pa.binary())
                    yield pa.RecordBatch.from_arrays([keys.slice(at, 500), _arrays(found, pa.int32()), packed], [key, "ids", "packed"])

    slots, pairs = literal(_slots(ranks), "array<map<string,int>>"), literal(merges(ranks), "array<string>")
    sizes = literal(sorted(set(map(len, ranks))), "array<int>")
    blocks = docs.select(key, text).mapInArrow(cut, f"keys array<{kind}>, texts array<binary>, pieces array<binary>")
    # Bound once: each use of a literal itself would be shipped anew.
    known = F.struct(slots.alias("slots"), pairs.alias("pairs"), sizes.alias("sizes"))
    folded = let(known, lambda v: F.transform("pieces", lambda piece: merged(piece, v["slots"], v["pairs"], v["sizes"])))
    return blocks.select("keys", "texts", folded.alias("ids")).mapInArrow(join, f"`{key}` {kind}, ids array<int>, packed binary")


def decoded(ids: Column, ranks_file: str) -> Column:
    """The bytes that an array of ids stands for: their pieces, joined; none for an empty array."""
    ranks = read_ranks(ranks_file)
    names = [""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        names[rank] = token.hex()
    return let(literal(names, "array<string>"), lambda pieces: F.unhex(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), "")))
