"""Packing of token sequences of several lengths.

Documents are cut into full windows, and what remains of each is routed to the smallest context size that holds it.
Each size is packed by itself; gaps in longer windows are filled from shorter sizes. Sequences of one size are
dealt into step groups of equal tokens. Every task packs its own documents, so no text is shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.tokens import encoder

#: Context sizes, longest first; tokens of a step group; the id that ends each document.
SIZES = (1024, 512, 256, 128, 64)
STEP_TOKENS, END = 8192, 0
#: Remainders that wait for partners, at most.
WAITING = 4096
#: Documents that are encoded at a time.
BATCH = 500


class Packer:
    """Packs pieces (document, start, length) of at most the longest size into sequences without padding."""

    def __init__(self, sizes: tuple[int, ...] = SIZES):
        self.sizes = sizes
        self.queues: dict[int, deque] = {size: deque() for size in sizes}
        self.waiting = 0

    def add(self, doc: int, tokens: int) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Take a document; yields finished sequences as (size, pieces)."""
        longest = self.sizes[0]
        for at in range(0, tokens - longest + 1, longest):
            yield longest, [(doc, at, longest)]
        if rest := tokens % longest:
            self._route((doc, tokens - rest, rest))
        if self.waiting > WAITING:
            yield from self._pack()

    def _route(self, piece: tuple[int, int, int]) -> None:
        self.queues[min(size for size in self.sizes if size >= piece[2])].append(piece)
        self.waiting += 1

    def _take(self, room: int, size: int) -> tuple[int, int, int] | None:
        """A piece for a gap in a window of `size`: the longest kind that fits, else one that is cut to fit."""
        kinds = [s for s in self.sizes if s <= size and self.queues[s]]
        if not kinds:
            return None
        doc, start, length = self.queues[next((s for s in kinds if s <= room), kinds[-1])].popleft()
        self.waiting -= 1
        if length > room:
            self._route((doc, start + room, length - room))
        return doc, start, min(length, room)

    def _pack(self) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Fill windows of every size, longest first, until nothing is left to fill them; the last ones stay open."""
        unfilled = []
        for size in self.sizes:
            while self.queues[size]:
                room, pieces = size, [self.queues[size].popleft()]
                self.waiting -= 1
                room -= pieces[0][2]
                while room and (piece := self._take(room, size)):
                    pieces.append(piece)
                    room -= piece[2]
                if room:
                    unfilled += pieces
                else:
                    yield size, pieces
        for piece in unfilled:
            self._route(piece)

    def close(self) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Pack all that waits. What fills no window is cut into sequences of falling powers of two."""
        yield from self._pack()
        rest = deque(piece for size in self.sizes for piece in self.queues[size])
        self.__init__(self.sizes)
        total = sum(length for _, _, length in rest)
        while total:
            size = min(1 << (total.bit_length() - 1), self.sizes[0])
            total -= size
            room, pieces = size, []
            while room:
                doc, start, length = rest.popleft()
                if length > room:
                    rest.appendleft((doc, start + room, length - room))
                pieces.append((doc, start, min(length, room)))
                room -= pieces[-1][2]
            yield size, pieces


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", sizes: tuple[int, ...] = SIZES, end: int = END) -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence, and its ids.

    `tokenizer` is the path of a tokenizer file. Columns: `key`, start, length, ids (little-endian unsigned 32-bit
    numbers), doc_tokens, sequence_id, offset, size (of the sequence), step_id. Each document ends with the id `end`,
    so null and empty texts are one token. Every token lies in exactly one piece, and no sequence needs padding.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = TaskContext.get().partitionId() << 33
        packer, ids, counts, left = Packer(sizes), {}, {}, {}
        keys, number, sequences = {}, 0, 0
        rows: list[tuple] = []

        def emit(finished: Iterator[tuple[int, list[tuple[int, int, int]]]]) -> None:
            nonlocal sequences
            for size, pieces in finished:
                offset = 0
                counts[size] = counts.get(size, -1) + 1
                step = base + counts[size] * size // STEP_TOKENS * 64 + size.bit_length()
                for doc, start, length in pieces:
                    data = ids[doc]
                    rows.append((keys[doc], start, length, data[4 * start : 4 * (start + length)], len(data) // 4, base + sequences, offset, size, step))
                    offset += length
                    left[doc] -= length
                    if not left[doc]:
                        del ids[doc], left[doc], keys[doc]
                sequences += 1

        def table() -> pd.DataFrame:
            found = pd.DataFrame(rows, columns=[key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "size", "step_id"])
            rows.clear()
            return found

        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at : at + BATCH]
                for name, data in zip(part[key], encoder(tokenizer).encode(part[text].tolist())):
                    number += 1
                    keys[number], ids[number] = name, data + np.uint32(end).tobytes()
                    left[number] = len(ids[number]) // 4
                    emit(packer.add(number, left[number]))
                if rows:
                    yield table()
        emit(packer.close())
        yield table()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInPandas(pack, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, size int, step_id long")
