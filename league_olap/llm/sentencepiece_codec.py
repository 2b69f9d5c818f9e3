"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it
came from, and the decoding back to text.

A text is first normalised: at each place the longest prefix that the model's compiled
character map knows is replaced, and for every normalised character the byte of the
original text where its source starts is recorded. Pieces are then found in the
normalised text and projected back through that record.

No piece of such a vocabulary holds a space mark behind another character, so merges
never cross the start of a word. Words are therefore encoded one by one and remembered,
which gives the same ids as encoding the whole text at once. Vocabularies without that
property get whole texts.

Defined results: a null text counts as empty; an empty text has no ids; repeated rows
each have their row.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_olap.llm.frames import map_column

SPACE = "▁"
#: Encoded words that a task remembers before it starts afresh, and their pieces: whole texts
#: without spaces are single words.
REMEMBERED, REMEMBERED_PIECES = 400_000, 2_000_000
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall


class CharacterMap:
    """The compiled character map of a normaliser: a double-array trie over UTF-8 bytes,
    whose leaves are offsets of zero-ended replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack("<I", blob[:4])[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size :]
        self.known: dict[bytes, tuple[int, str] | None] = {}

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, str] | None:
        """Length in bytes of the longest known prefix of ``data[at:]``, and its replacement."""
        if not self.units:
            return None
        node, best, n = self._offset(self.units[0]), None, 0
        for byte in memoryview(data)[at:]:
            node ^= byte
            unit = self.units[node]
            if unit & 0x800000FF != byte:
                break
            n += 1
            node ^= self._offset(unit)
            if unit & 0x100:
                best = (n, self.units[node] & 0x7FFFFFFF)
        if best is None:
            return None
        end = self.replacements.index(b"\0", best[1])
        return best[0], self.replacements[best[1] : end].decode("utf-8")


class Normalizer:
    """Normalised text, and for each of its characters the original byte where its source
    starts (one entry more closes the last)."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix = spec.add_dummy_prefix
        self.trim = spec.remove_extra_whitespaces

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        if not text:
            return "", np.zeros(1, np.int32)
        if not self.map.units and not self.trim:
            data = np.frombuffer(text.encode("utf-8"), np.uint8)
            starts = np.flatnonzero((data & 0xC0) != 0x80)
            lead = [0] if self.prefix else []
            return SPACE * self.prefix + text.replace(" ", SPACE), np.concatenate([lead, starts, [len(data)]]).astype(np.int32)
        return self._mapped(text.encode("utf-8"))

    def _mapped(self, data: bytes) -> tuple[str, np.ndarray]:
        out: list[str] = []
        source: list[int] = []
        at = 0
        after_space = self.trim
        while at < len(data):
            found = self.map.longest_prefix(data, at)
            if found is None:
                width = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                found = width, data[at : at + width].decode("utf-8")
            width, new = found
            if after_space:
                new = new.lstrip(" ")
            if new:
                if not out and self.prefix:
                    out.append(SPACE)
                    source.append(at)
                out.append(new.replace(" ", SPACE))
                source.extend([at] * len(new))
                after_space = self.trim and new.endswith(" ")
            at += width
        joined, end = "".join(out), len(data)
        while self.trim and joined.endswith(SPACE):
            joined = joined[:-1]
            end = source.pop()
        return joined, np.array([*source, end], np.int32)


class Codec:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with space marks as suffixes or user-defined pieces are not supported")
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = Normalizer(proto.normalizer_spec)
        spec = proto.normalizer_spec
        spec.name, spec.precompiled_charsmap = "identity", b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.unknown = self.encoder.unk_id()
        self.widths = [len(p.piece) for p in proto.pieces]
        self.bytes = {i: int(p.piece[3:5], 16) for i, p in enumerate(proto.pieces) if p.type == p.BYTE}
        self.by_word = not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.plain = np.array([0 if p.type in (p.BYTE, p.UNKNOWN) else w for p, w in zip(proto.pieces, self.widths, strict=True)], np.int32)
        self._forget()

    def _forget(self) -> None:
        """Start with no remembered words. ``seen`` numbers words; word w has the pieces
        from first[w] to first[w + 1] of ``ids``, which cover ``covered`` characters each."""
        self.seen: dict[str | tuple[str], int] = {}
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.covered = np.zeros(0, np.int32)

    def _words(self, normal: str) -> list:
        """Words of a normalised text, without the space mark that leads each. A word that
        no mark leads is a tuple."""
        if not normal:
            return []
        if not self.by_word:
            return [(normal,)]
        if normal[0] == SPACE and SPACE * 2 not in normal:
            return normal[1:].split(SPACE)
        return [w[1:] if w[0] == SPACE else (w,) for w in WORDS(normal)]

    def _characters(self, word: str, ids: list[int]) -> list[int]:
        """Characters that each piece covers. Of a character spelled in bytes, the last byte has it."""
        if self.unknown in ids:
            data = word.encode("utf-8")
            return [len(data[p.begin : p.end].decode("utf-8")) for p in self.encoder.encode(word, return_type="proto").pieces]
        out, left = [], 0
        for i in ids:
            byte = self.bytes.get(i)
            if byte is None:
                out.append(self.widths[i])
            else:
                left = left - 1 if left else (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
                out.append(int(not left))
        return out

    def _learn(self, new: list) -> None:
        words = [w[0] if isinstance(w, tuple) else SPACE + w for w in new]
        found = self.encoder.encode(words, num_threads=1)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        covered = self.plain[ids]
        ends = np.cumsum(sizes)
        for w in np.unique(np.searchsorted(ends, np.flatnonzero(covered == 0), "right")).tolist():
            covered[ends[w] - sizes[w] : ends[w]] = self._characters(words[w], found[w])
        self.seen.update(zip(new, range(len(self.seen), len(self.seen) + len(new)), strict=True))
        self.first = np.concatenate([self.first, self.first[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])
        self.covered = np.concatenate([self.covered, covered])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the texts, one after the other; the offsets, one more than ids for
        each text; and where each text's ids start (one entry more closes the last)."""
        if len(self.seen) > REMEMBERED or len(self.ids) > REMEMBERED_PIECES:
            self._forget()
        normal = [self.normalize(t) for t in texts]
        words = [self._words(n) for n, _ in normal]
        flat = list(chain.from_iterable(words))
        number = np.fromiter(map(self.seen.get, flat, repeat(-1)), np.int64, len(flat))
        if len(missing := np.flatnonzero(number < 0)):
            unseen = [flat[i] for i in missing.tolist()]
            self._learn(list(dict.fromkeys(unseen)))
            number[missing] = [self.seen[w] for w in unseen]
        sizes = self.first[number + 1] - self.first[number]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.first[number] - ends[:-1], sizes) + np.arange(ends[-1])
        starts = ends[np.cumsum([0, *map(len, words)])]
        characters = np.concatenate([[0], np.cumsum(self.covered[at])])
        offsets = [s[characters[a : b + 1] - characters[a]] for a, b, (_, s) in zip(starts[:-1], starts[1:], normal, strict=True)]
        return self.ids[at], np.concatenate(offsets), starts


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, offsets) for every row: the piece ids of the whole text, and one offset
    more than ids, so that piece i stands for the original bytes offsets[i] to offsets[i + 1]."""

    def kernel():
        encoder = codec(model)

        def run(texts: list) -> list[pa.Array]:
            ids, offsets, starts = encoder.encode([t or "" for t in texts])
            return [
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids)),
                pa.ListArray.from_arrays(pa.array(starts + np.arange(len(starts)), pa.int32()), pa.array(offsets, pa.int32())),
            ]

        return run

    return map_column(docs, text, kernel, "ids array<int>, offsets array<int>", (key,), chunk_bytes=4 << 20)


def decode(encoded: DataFrame, model: bytes, *, keep: tuple[str, ...] = ("doc_id",), ids: str = "ids") -> DataFrame:
    """The ``keep`` columns and ``decoded``, the text that the ids stand for. Null ids: empty."""

    def kernel():
        decoder = codec(model).decoder
        return lambda rows: [pa.array(decoder.decode([r or [] for r in rows], num_threads=1), pa.string())]

    return map_column(encoded, ids, kernel, "decoded string", keep)


def round_trip_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: how many ids it has, digests of the ids and of the text decoded from
    them, and how many bytes of the original the pieces cover."""
    encoded = encode(docs, model)
    counted = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1)).cast("long").alias("covered_bytes"),
        "ids",
    )
    kept = ("doc_id", "n_tokens", "ids_sha256", "covered_bytes")
    return decode(counted, model, keep=kept).select(*kept, F.sha2("decoded", 256).alias("decoded_sha256"))
