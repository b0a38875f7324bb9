"""Fast token ids of many texts with a tokenizer file."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids are remembered by each Python process, at most; then it starts afresh.
REMEMBERED = 1_000_000
#: New words that are encoded in one call.
TOGETHER = 64


class Encoder:
    """Encodes texts as the tokenizer does, but each distinct word only once.

    For byte-level tokenizers that take one space before a word as part of it: there, the text between two
    single spaces is encoded alike wherever it stands. Texts where white space precedes a space are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes | None] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), TOGETHER):
            group = words[at : at + TOGETHER]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(group)], add_special_tokens=False)[0].ids, "<u4")
            starts = np.flatnonzero(self.opens[ids]) * 4
            data = ids.tobytes()
            self.known.update(zip(group, (data[a:b] for a, b in zip(starts, [*starts[1:], len(data)]))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; nothing for null and empty texts."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [(text or "").split(" ") for text in texts]
        new = {word for words in split for word in words[1:] if word not in self.known}
        odd = {word for word in new if not word or word[-1].isspace()}
        self.known.update(dict.fromkeys(odd))
        self._learn(sorted(new - odd))
        found = []
        for text, (first, *rest) in zip(texts, split):
            if rest and (not first or first[-1].isspace()):
                found.append(self._whole(text))
                continue
            try:
                found.append(b"".join([self._whole(first) if first else b"", *[self.known[word] for word in rest]]))
            except TypeError:
                found.append(self._whole(text))
        return found


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this process for a tokenizer file."""
    return Encoder(path)
