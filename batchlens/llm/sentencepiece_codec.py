"""SentencePiece encoding and decoding of whole texts, with a batched Viterbi search.

A text is cut into words, and every distinct word is segmented once: into the pieces of
the vocabulary whose scores add up highest.  Words of equal length advance together,
one character a step.  Hashes of all substrings that end there are looked up among the
sorted hashes of the pieces; the best way to reach the character is a maximum over
where its last piece starts, and that start is kept as a backpointer.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"

# Distinct words kept per Python worker, documents encoded together, and characters searched together.
CACHED_WORDS = 300_000
BATCH_DOCUMENTS = 500
BATCH_CHARACTERS = 1 << 20

_BASE = np.uint64(0xD6E8FEB86659FD93)
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with scores; ids are positions.  ``kinds`` has n for normal, b for byte, u for unknown, c for others."""

    pieces: list[str]
    scores: list[float]
    kinds: str

    @staticmethod
    def load(model: bytes) -> Vocabulary:
        """The vocabulary of a SentencePiece model file.

        A unigram model has log probabilities as scores.  A merge model has minus the
        rank of each piece instead, whose log probability is estimated by Zipf's law.
        """
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        kinds = "".join("u" if sp.is_unknown(i) else "b" if sp.is_byte(i) else "c" if sp.is_control(i) or sp.is_unused(i) else "n" for i in ids)
        scores = np.array([sp.get_score(i) for i in ids])
        normal = np.array([k == "n" for k in kinds])
        if (scores[normal] == np.round(scores[normal])).all():
            scores = np.where(normal, -np.log(np.abs(scores) + 2.7) - np.log(np.log(len(scores))), scores)
        return Vocabulary([sp.id_to_piece(i) for i in ids], scores.tolist(), kinds)


def _hash_steps(characters: np.ndarray) -> np.ndarray:
    x = (characters.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def _prefix_hashes(characters: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, ... characters of each row."""
    steps = _hash_steps(characters)
    found = np.zeros((len(steps), steps.shape[1] + 1), np.uint64)
    for i in range(steps.shape[1]):
        found[:, i + 1] = found[:, i] * _BASE + steps[:, i]
    return found


def _characters(words: Sequence[str]) -> np.ndarray:
    """The code points of equally long words, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1)


class Codec:
    """Encodes and decodes texts with a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        kinds = np.array(list(vocabulary.kinds))
        self._pieces = [p.replace(SPACE, " ").encode(errors="surrogatepass") for p in vocabulary.pieces]
        byte_ids = np.flatnonzero(kinds == "b").tolist()
        for i in byte_ids:
            self._pieces[i] = bytes([int(vocabulary.pieces[i][3:-1], 16)])
        self._bytes = {self._pieces[i][0]: i for i in byte_ids}
        self._unknown = int(np.flatnonzero(kinds == "u")[0])
        self._pieces[self._unknown] = " ⁇ ".encode()
        for i in np.flatnonzero(kinds == "c"):
            self._pieces[i] = b""
        self._spelling = pa.array(self._pieces, pa.large_binary())
        normal = np.flatnonzero(kinds == "n")
        hashes = np.array([_prefix_hashes(_characters([vocabulary.pieces[i]]))[0, -1] for i in normal], np.uint64)
        order = np.argsort(hashes)
        self._keys, self._ids = np.append(hashes[order], np.iinfo(np.uint64).max), np.append(normal[order], self._unknown)
        self._scores = np.append(np.array(vocabulary.scores)[normal[order]], -np.inf).astype(np.float32)
        self._unknown_score = float(self._scores[:-1].min()) - 10 if len(normal) else -10.0
        self._longest = max((len(vocabulary.pieces[i]) for i in normal), default=1)
        # a piece that goes on past a space keeps texts from being cut into words
        self._by_word = not any(SPACE in vocabulary.pieces[i].lstrip(SPACE) for i in normal)
        self._words: dict[str, bytes] = {}

    def segment(self, words: Sequence[str]) -> Iterator[list[int]]:
        """The best segmentation of each of some equally long words; of equals, that with the longest last piece."""
        characters = _characters(words)
        n, length = characters.shape
        prefix = _prefix_hashes(characters)
        powers = np.cumprod(np.full(self._longest, _BASE), dtype=np.uint64)
        best = np.zeros((n, length + 1), np.float32)
        start, piece = np.zeros((n, length + 1), np.int32), np.zeros((n, length + 1), np.int32)
        rows = np.arange(n)
        for end in range(1, length + 1):
            first = max(0, end - self._longest)
            hashes = prefix[:, end, None] - prefix[:, first:end] * powers[end - first - 1 :: -1][: end - first]
            at = np.searchsorted(self._keys, hashes)
            known = self._keys[at] == hashes
            total = best[:, first:end] + np.where(known, self._scores[at], np.float32(-np.inf))
            total[:, -1] = np.where(known[:, -1], total[:, -1], best[:, end - 1] + np.float32(self._unknown_score))
            last = total.argmax(axis=1)
            best[:, end], start[:, end] = total[rows, last], first + last
            piece[:, end] = np.where(known[rows, last], self._ids[at[rows, last]], self._unknown)
        for word, starts, pieces in zip(words, start.tolist(), piece.tolist(), strict=True):
            found, end = [], length
            while end:
                found.append((pieces[end], starts[end], end))
                end = starts[end]
            yield self._spelled(word, found[::-1])

    def _spelled(self, word: str, found: list[tuple[int, int, int]]) -> list[int]:
        """Ids of the pieces; unknown characters become their bytes, or one unknown id for a run of them."""
        ids: list[int] = []
        for piece, start, end in found:
            if piece != self._unknown:
                ids.append(piece)
            elif self._bytes:
                ids += [self._bytes[b] for b in word[start:end].encode(errors="surrogatepass")]
            elif not ids or ids[-1] != piece:
                ids.append(piece)
        return ids

    def _learn(self, words: Iterable[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for length, group in by_length.items():
            step = max(1, BATCH_CHARACTERS // (length * self._longest))
            for i in range(0, len(group), step):
                part = group[i : i + step]
                self._words.update((word, np.array(ids, "<i4").tobytes()) for word, ids in zip(part, self.segment(part), strict=True))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text, to which a leading space is added unless it is empty."""
        cut = [self._cut(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        self._learn(word for word in set().union(*cut) if word not in self._words)
        return [np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<i4") for words in cut]

    def _cut(self, text: str) -> list[str]:
        return _WORD.findall(text) if self._by_word else [text]

    def decode(self, texts: pa.ListArray) -> list[str]:
        """The text that each list of ids spells, without the leading space that encoding added.

        The pieces of all lists are copied one after the other into a single buffer, which is cut where the lists end.
        """
        spelled = self._spelling.take(texts.flatten())
        if not len(spelled):
            return [""] * len(texts)
        ends = np.frombuffer(spelled.buffers()[1], np.int64)
        cuts = ends[np.cumsum([0, *pc.list_value_length(texts).fill_null(0).to_numpy()])].tolist()
        letters = spelled.buffers()[2].to_pybytes()
        return [letters[a:b].decode(errors="replace").removeprefix(" ") for a, b in pairwise(cuts)]


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and its ids as an array.  A null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema[id_col].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_DOCUMENTS):
                batch = whole.slice(start, BATCH_DOCUMENTS)
                ids = codec.encode([text or "" for text in batch.column(1).to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))], names=["doc_id", "ids"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids spell; null ids spell an empty one."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_DOCUMENTS):
                batch = whole.slice(start, BATCH_DOCUMENTS)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codec.decode(batch.column(1)), pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, ids array<int>, text string")
