"""Hashed character n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes other than letters, as a space: ASCII punctuation, digits and controls.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
MULTIPLIER = np.uint32(0x9E3779B1)


class Grams:
    """The n-grams of ``texts``, in lower case with everything but letters as spaces, for
    n from ``shortest`` to ``longest`` bytes, hashed to ``bits`` bits. No n-gram reaches
    into another text."""

    def __init__(self, texts: list[str | None], shortest: int, longest: int, bits: int):
        data = [b" " + (t or "").lower().encode("utf-8").translate(LETTERS) + b" " for t in texts]
        pad = b" " * longest
        self.shortest, self.longest, self.bits = shortest, longest, bits
        self.lengths = np.fromiter(map(len, data), np.int64, len(data))
        self.starts = np.concatenate([[0], np.cumsum(self.lengths + longest)[:-1]]).astype(np.int64)
        self.bytes = np.frombuffer(pad.join(data) + pad, np.uint8)

    def __iter__(self) -> Iterator[np.ndarray]:
        """For each n, the hash of the n-gram that starts at each byte."""
        size = len(self.bytes) - self.longest
        code = np.zeros(size, np.uint32)
        for n in range(1, self.longest + 1):
            code *= np.uint32(0x01000193)
            code += self.bytes[n - 1 : size + n - 1]
            code += np.uint32(n)
            if n >= self.shortest:
                yield (code * MULTIPLIER) >> np.uint32(32 - self.bits)

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """Number of the text that holds each byte."""
        return np.searchsorted(self.starts, at, "right") - 1

    def means(self, weights: np.ndarray) -> np.ndarray:
        """For each text, the mean over its n-grams of their rows in ``weights``."""
        edges = np.stack([self.starts, self.starts + self.lengths], 1).ravel()
        total = np.zeros((len(self.starts), weights.shape[1]))
        for codes in self:
            edge = np.minimum(edges, len(codes))
            for j in range(weights.shape[1]):
                running = np.concatenate([[0.0], np.cumsum(weights[:, j][codes], dtype=np.float64)])
                total[:, j] += running[edge[1::2]] - running[edge[::2]]
        return total / (self.lengths * (self.longest - self.shortest + 1))[:, None]
