"""Best-fit packing of tokenised documents into training sequences.

Documents are tokenised, cut into pieces no longer than a sequence, and packed so
that few sequences are needed.  Every sequence has three capacities: tokens,
documents, and attention cost (the sum of the squared piece lengths).

Piece lengths are whole numbers up to the sequence length, so the plan needs only
how many pieces have each length: a table of at most ``tokens`` rows, however large
the corpus.  The plan places lengths from long to short, each into the open
sequences that fit best; a run of sequences with equal contents is one entry.  Each
piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.bpe import ByteBpe
from batchlens.llm.scratch import saved

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

# Pieces of one length are ranked in groups of about this many rows.
RANK_GROUP_ROWS = 20_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold.  ``documents`` and ``attention`` default to what ``tokens`` allows anyway."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=np.int64)


def cut(n_tokens: int, limit: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: all of ``limit`` tokens but the first, which takes the rest."""
    first = n_tokens % limit or min(n_tokens, limit)
    return [(0, first), *((start, limit) for start in range(first, n_tokens, limit))]


def token_pieces(docs: DataFrame, tokenizer_json: str, limit: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of every document: doc_id, piece, start, length, ids_crc32.

    ``tokenizer_json`` is the content of the tokenizer file.  ``end_id`` follows
    each document's ids.  A null text counts as empty, so it is one piece of one
    token; rows repeated in ``docs`` are packed as often as they occur.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = int(end_id).to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(spec.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = bpe.encode(text.as_py() or "").tobytes() + end
                rows += [(doc_id, i, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])) for i, (start, length) in enumerate(cut(len(ids) // 4, limit))]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pieces, PIECES_SCHEMA)


def plan_sequences(counts: dict[int, int], capacity: Capacity, weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "residual_norm") -> pd.DataFrame:
    """Where the pieces of each length go: one row per run of equal placements.

    ``counts`` maps length to number of pieces.  The pieces ranked ``first`` to
    ``first + pieces - 1`` of a length fill sequences ``sequence``, ``sequence + 1``,
    ..., ``each`` to a sequence, from ``offset`` on.

    Among the open sequences that can take a piece under every capacity, the rule
    picks by the capacities as fractions of a whole sequence: ``residual_norm`` the
    smallest weighted norm of what would remain, ``dot_product`` the largest
    weighted product of demand and residual.
    """
    whole, w = capacity.vector(), np.asarray(weights, dtype=float)
    residual = np.empty((64, 3), dtype=np.int64)  # per run of sequences that hold the same lengths
    first_of, size_of = np.zeros(64, dtype=np.int64), np.zeros(64, dtype=np.int64)
    runs = opened = 0
    placed = []
    for length in sorted(counts, reverse=True):
        left, done = counts[length], 0
        need = np.array([length, 1, length**2], dtype=np.int64)
        if (need > whole).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        while left:
            if runs + 2 > len(residual):
                residual, first_of, size_of = (np.concatenate([x, np.zeros_like(x)]) for x in (residual, first_of, size_of))
            fits = np.flatnonzero((residual[:runs] >= need).all(axis=1))
            if len(fits):
                space = residual[fits] / whole
                if rule == "residual_norm":
                    run = fits[np.argmin(((space - need / whole) ** 2) @ w)]
                elif rule == "dot_product":
                    run = fits[np.argmax((space * (need / whole)) @ w)]
                else:
                    raise ValueError(f"unknown rule {rule!r}")
            else:
                run, residual[runs], first_of[runs] = runs, whole, opened
                each = int((whole // need).min())
                size_of[runs] = -(-left // each)
                opened += int(size_of[runs])
                runs += 1
            # a sequence that just took a piece has less room, so it stays the best fit until it is full
            each = min(int((residual[run] // need).min()), left)
            filled = min(left // each, int(size_of[run]))
            placed.append((length, done, each * filled, int(first_of[run]), each, int(whole[0] - residual[run, 0])))
            if filled < size_of[run]:  # the others keep their room
                residual[runs], first_of[runs], size_of[runs] = residual[run], first_of[run] + filled, size_of[run] - filled
                runs += 1
            residual[run] -= each * need
            size_of[run] = filled
            done, left = done + each * filled, left - each * filled
        # runs that can't take even a single token are full
        open_runs = np.flatnonzero((residual[:runs] > 0).all(axis=1))
        residual[: len(open_runs)], first_of[: len(open_runs)], size_of[: len(open_runs)] = residual[open_runs], first_of[open_runs], size_of[open_runs]
        runs = len(open_runs)
    return pd.DataFrame(placed, columns=["length", "first", "pieces", "sequence", "each", "offset"]).astype("int64")


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "residual_norm") -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with the sequence_id and offset of each.

    Sequences are numbered from 0 and filled without gaps.  An empty table gives
    an empty result; repeated rows each get a place of their own.
    """
    pieces = saved(pieces, "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity.tokens rows
    plan = plan_sequences(counts, capacity, weights, rule).sort_values(["length", "first"])
    shift = 1 << 40
    starts = (plan["length"] * shift + plan["first"]).to_numpy()
    first, sequence, each, offset = (plan[c].to_numpy() for c in ("first", "sequence", "each", "offset"))

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(starts, length.to_numpy() * shift + rank.to_numpy(), side="right") - 1
        nth = rank.to_numpy() - first[row]
        return pd.DataFrame({"sequence_id": sequence[row] + nth // each[row], "offset": offset[row] + nth % each[row] * length.to_numpy()})

    # rank within the length, by groups: a length that holds a third of all pieces is spread over many
    groups = max(1, sum(counts.values()) // RANK_GROUP_ROWS)
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("length", "rank_group").count().select("length", "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ranked_before"))
    within = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["length", "rank_group"])
    placed = ranked.withColumn("place", place("length", F.col("rank") + F.col("ranked_before")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: Capacity = Capacity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenises, cuts and packs whole documents; see ``token_pieces`` and ``pack``."""
    return pack(token_pieces(docs, tokenizer_json, capacity.tokens, id_col=id_col, text_col=text_col), capacity)
