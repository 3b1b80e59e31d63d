"""Encoding and decoding of whole texts with merge-type SentencePiece vocabularies.

A text is cut wherever no piece of the vocabulary joins two characters, so the
segments merge independently.  Each segment starts as single characters; an
agenda of its adjacent symbol pairs, ordered by piece score and then position,
gives the pair to merge next, until no pair forms a piece.  The agendas of
many segments are kept in one array and advance together.  Characters outside
the vocabulary become UTF-8 byte pieces.

Segments new to a worker are also encoded by the sentencepiece library, in one
call per part of an Arrow batch, and every document reports whether the two
agreed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import parts

SPACE = "▁"
#: Bytes of known words and segments that a worker holds before it forgets those
#: not in use, and roughly what each takes besides its characters and ids.
REMEMBERED, ENTRY = 60_000_000, 220
#: Bytes of text encoded at a time, which bounds the words that are new at once.
PART = 1_000_000
NEVER = np.iinfo(np.int64).max


class Parts:
    """Runs of values, given as bytes, to be joined again and again in different orders."""

    def __init__(self, runs: list[bytes], kind: type):
        self.values = np.frombuffer(b"".join(runs), kind)
        self.sizes = np.fromiter(map(len, runs), np.int64, len(runs)) // self.values.itemsize
        self.starts = np.cumsum(self.sizes) - self.sizes

    def joined(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs numbered ``order`` in a row, and where each ends."""
        sizes = self.sizes[order]
        ends = np.cumsum(sizes)
        return self.values[np.repeat(self.starts[order] - ends + sizes, sizes) + np.arange(sizes.sum())], ends


def _glued(texts: pa.StringArray) -> pa.StringArray:
    """``texts`` with each space that follows another one written as ``SPACE``,
    so that a text can be cut at its remaining spaces."""
    runs = pc.match_substring_regex(texts, f"^ |[ {SPACE}] ")
    if not pc.any(runs).as_py():
        return texts
    return pa.array([re.sub(f"([ {SPACE}])( +)", lambda m: m[1] + SPACE * len(m[2]), " " + t)[1:] if run else t
                     for t, run in zip(texts.to_pylist(), runs.to_pylist())], pa.string())


class Codec:
    """Encoder and decoder of one vocabulary, given as its file's contents.

    The vocabulary must be of the merge type, change nothing in a text but put
    one space before it, and have byte pieces.
    """

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        if lib.normalize(" A  b ") != f"{SPACE}{SPACE}A{SPACE}{SPACE}b{SPACE}":
            raise ValueError("vocabularies that normalise texts are not supported")
        pieces = [lib.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if lib.is_control(i) or lib.is_unknown(i)}
        values = {i: int(p[3:5], 16) for i, p in enumerate(pieces) if lib.is_byte(i)}
        if len(values) != 256:
            raise ValueError("the vocabulary has no byte pieces")
        self.byte_ids = np.array(sorted(values, key=values.get), np.uint32)
        self.surfaces = Parts([b"" if i in special else bytes([values[i]]) if i in values
                               else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)], np.uint8)
        self.ends = [np.uint32(i).tobytes() for i in (lib.bos_id(), lib.eos_id())]

        ids = {p: i for i, p in enumerate(pieces) if i not in special and i not in values}
        self.unknown = size
        self.characters = np.full(0x110000, size, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        joins = sorted((ids[p[:k]] * (size + 1) + ids[p[k:]], i) for p, i in ids.items()
                       for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.pairs, self.joined = np.array(joins, np.int64).T.copy()
        self.ranks = np.unique([-lib.get_score(i) for i in range(size)], return_inverse=True)[1].astype(np.int64)

        self.segments = self._cuts(ids, rf"{SPACE}*[^\W\d_²]+|{SPACE}*(?:(?!{SPACE})[\W\d_²])+|{SPACE}+")
        self.known_words: dict[str, bytes] = {}
        self.known_segments: dict[str, bytes] = {}
        self.disputed: set[str] = set()
        self.held = 0

    @staticmethod
    def _cuts(ids: Iterable[str], pattern: str) -> re.Pattern:
        """``pattern`` if it leaves every piece whole, else one for whole texts."""
        cut = re.compile(pattern)
        return cut if all(cut.match(p).end() == len(p) for p in ids) else re.compile(r"(?s).+")

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the pieces that two neighbours form, or -1."""
        wanted = left * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.joined[at], -1)

    def merge(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments in a row and their number for each; none may be empty."""
        points = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
        symbols, owner = self.characters[points], np.repeat(np.arange(len(segments)), [len(s) for s in segments])
        inner = np.append(owner[1:] == owner[:-1], False)
        joined = np.where(inner, self._join(symbols, np.append(symbols[1:], 0)), -1)
        done: list[tuple[np.ndarray, ...]] = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            agenda = np.where(joined >= 0, self.ranks[joined] << 32 | np.arange(len(symbols)), NEVER)
            first = np.minimum.reduceat(agenda, starts)
            ended = np.repeat(first == NEVER, np.diff(np.append(starts, len(symbols))))
            done.append((owner[ended], symbols[ended], points[ended]))
            left = first[first != NEVER] & 0xFFFFFFFF
            symbols[left] = joined[left]
            kept = ~ended
            kept[left + 1] = False
            left = (np.cumsum(kept) - 1)[left]
            symbols, owner, points, joined = symbols[kept], owner[kept], points[kept], joined[kept]
            for at in (left, left[left > 0] - 1):
                after = np.minimum(at + 1, len(symbols) - 1)
                beside = (after > at) & (owner[after] == owner[at])
                joined[at] = np.where(beside, self._join(symbols[at], symbols[after]), -1)
        owner, symbols, points = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        owner, symbols, points = owner[order], symbols[order], points[order]
        if (outside := np.flatnonzero(symbols == self.unknown)).size:
            encoded = [chr(c).encode() for c in points[outside]]
            times = np.ones(len(symbols), np.int64)
            times[outside] = [len(e) for e in encoded]
            symbols, owner = np.repeat(symbols, times), np.repeat(owner, times)
            symbols[symbols == self.unknown] = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        return symbols.astype(np.uint32), np.bincount(owner, minlength=len(segments))

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before, and compare their segments with the library.

        The library puts a space before every text.  A line feed after it
        keeps that space apart, as no piece joins a line feed.
        """
        cut = {w: self.segments.findall(SPACE + w) for w in words}
        new = list({s for parts in cut.values() for s in parts if s not in self.known_segments})
        if new:
            ids, sizes = self.merge(new)
            raw, ends = ids.tobytes(), (4 * np.cumsum(sizes)).tolist()
            own = [raw[i:j] for i, j in zip([0, *ends], ends)]
            self.known_segments.update(zip(new, own))
            self.held += ENTRY * len(new) + len(raw) + sum(map(len, new))
            theirs = self.library.encode(["\n" + s for s in new], num_threads=1)
            if list(chain.from_iterable(t[2:] for t in theirs)) != ids.tolist() or [len(t) - 2 for t in theirs] != sizes.tolist():
                self.disputed.update(s for s, o, t in zip(new, own, theirs) if np.array(t[2:], np.uint32).tobytes() != o)
        known = self.known_segments
        for word, segments in cut.items():
            self.known_words[word] = known[segments[0]] if len(segments) == 1 else b"".join([known[s] for s in segments])
            self.held += ENTRY + len(word) + (len(self.known_words[word]) if len(segments) > 1 else 0)

    def _forget(self, words: list[str]) -> None:
        """Keep only the given words, if none of their segments is disputed."""
        known = self.known_words
        if self.disputed:
            words = [w for w in words if self.disputed.isdisjoint(self.segments.findall(SPACE + w))]
        self.known_words = {w: known[w] for w in words if w in known}
        self.held = sum(ENTRY + len(w) + len(ids) for w, ids in self.known_words.items())
        self.known_segments, self.disputed = {}, set()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, begin and end included, the offsets of
        each text's ids, and whether the library agrees on each text."""
        words = pc.split_pattern(_glued(texts), " ")
        numbers = words.flatten().dictionary_encode()
        distinct = numbers.dictionary.to_pylist()
        if self.held > REMEMBERED:
            self._forget(distinct)
        self._learn([w for w in distinct if w not in self.known_words])
        parts = Parts([*map(self.known_words.__getitem__, distinct), *self.ends], np.uint32)
        # The begin and end ids stand around each text's words; an empty text has no words.
        bounds, filled = words.offsets.to_numpy(), pc.binary_length(texts).to_numpy() > 0
        within, counts = np.repeat(filled, np.diff(bounds)), np.diff(bounds) * filled
        order = np.insert(numbers.indices.to_numpy()[within], np.repeat(np.append(0, np.cumsum(counts)), 2)[1:-1],
                          np.tile([len(distinct), len(distinct) + 1], len(texts)))
        ids, ends = parts.joined(order)
        agreed = np.ones(len(texts), bool)
        if self.disputed:
            bad = np.array([not self.disputed.isdisjoint(self.segments.findall(SPACE + w)) for w in distinct] + [False] * 2)
            agreed = ~np.logical_or.reduceat(bad[order], np.append(0, np.cumsum(counts + 2))[:-1])
        return ids, np.append(0, ends[np.cumsum(counts + 2) - 1]), agreed

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of consecutive ids, without begin and end ids and the space put first."""
        surface, ends = self.surfaces.joined(ids)
        raw, at = surface.tobytes(), np.append(0, ends)[offsets].tolist()
        return [raw[i:j].decode(errors="replace").removeprefix(" ") for i, j in zip(at, at[1:])]


_codecs: dict[bytes, Codec] = {}


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text with the vocabulary file's contents ``model``.

    Returns per row of ``docs``: ``doc_id``; ``ids``, little-endian 32-bit
    integers with begin and end ids; ``decoded``, the text of those ids; and
    ``agreed``, whether the sentencepiece library encodes the text's segments
    alike.  A null text counts as empty and has the two end ids alone.  Long
    texts and batches are taken up in parts, so memory follows the longest text.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codecs.get(model) or _codecs.setdefault(model, Codec(model))
        for batch in batches:
            for part in parts(batch, limit=PART):
                ids, offsets, agreed = codec.encode(part.column(1))
                packed = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(
                    (4 * offsets).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part.column(0), packed, pa.array(
                    codec.decode(ids, offsets), pa.string()), pa.array(agreed)], ["doc_id", "ids", "decoded", "agreed"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(code, f"doc_id {kind}, ids binary, decoded string, agreed boolean")
