"""Near-duplicate documents: a set similarity join by chosen paths of minwise tokens.

A document's set is its distinct word shingles.  Two documents are linked when the
Jaccard similarity of their sets reaches the threshold; linked documents form groups.

1. Documents with equal sets form a class, and one of each class goes on.
2. Every set gets 64 minwise tokens.  A tree sends each document to child nodes by a
   few of its tokens, chosen at random for the node; a node that is still large
   branches again, a small one compares its documents' tokens exhaustively.  Similar
   documents share most tokens, so they soon meet; independent trees repeat this
   until a missed pair is unlikely.
3. What met and looks similar is gathered, and links are confirmed on the full sets.

Equal texts never multiply the work, and no step writes out the pairs of a group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.components import connected_components
from batchlens.llm.runs import runs
from batchlens.llm.scratch import saved

TOKENS = 64
TREES = 12
# A node of up to so many documents is compared exhaustively; deeper than MAX_DEPTH any node is.
SMALL_NODE = 4_096
MAX_DEPTH = 6
# Rows of one first-level node, and documents of one group, that a task handles together.
NODE_ROWS = 200_000
GROUP_DOCUMENTS = 4_000
# Up to so many (document, task) rows, 16 bytes each, go to the texts; above that, the texts are shuffled to them.
BROADCAST_MEETINGS = 4_000_000

_RNG = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_FACTORS = _RNG.integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


@lru_cache(1)
def _powers(n: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64."""
    return np.cumprod(np.full(n, np.uint64(0xD6E8FEB86659FD93)), dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted 64-bit hashes of the distinct ``size``-word shingles of a whole text.

    A-Z count as a-z.  Words are runs of anything but ASCII white space.  A text of
    fewer words has one shingle, all of them; one without words has none.
    """
    raw = np.frombuffer((text or "").encode(errors="surrogatepass").lower(), dtype=np.uint8)
    inside = np.concatenate([[False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    letters = raw[inside[1:-1]]
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    powers = _powers(1 << max(6, int(lengths.max()).bit_length()))
    words = _mixed(np.add.reduceat(_BYTE_VALUES[letters] * powers[place], firsts) + lengths.astype(np.uint64))
    size = min(size, len(words))
    found = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        found = _mixed(found + words[i : len(words) - size + 1 + i])
    return np.unique(found)


def minwise_tokens(found: np.ndarray) -> np.ndarray:
    """For each of the hash functions, the smallest value over a set that isn't empty."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for start in range(0, len(found), 4096):
        least = np.minimum(least, (found[start : start + 4096, None] * _FACTORS).min(axis=0))
    return least


def _chosen(rng: np.random.Generator, similarity: float) -> np.ndarray:
    """The tokens by which a node branches: 1 / similarity on average, never none."""
    slots = np.flatnonzero(rng.random(TOKENS) < 1 / (similarity * TOKENS))
    return slots if len(slots) else rng.integers(TOKENS, size=1)


def sketch(docs: DataFrame, size: int, similarity: float, trees: int = TREES) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature, nodes) per row of ``docs`` (doc_id, text).

    ``set_key`` is equal for equal sets, ``signature`` has a byte of each minwise
    token, ``nodes`` the first-level nodes of all trees.
    """
    rng = np.random.default_rng(trees)
    slots = np.concatenate([_chosen(rng, similarity) for _ in range(trees)])
    salts = rng.integers(0, 2**63, len(slots), dtype=np.uint64)
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("signature", pa.binary()), ("nodes", pa.list_(pa.int64()))])

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingles(text.as_py(), size)
                if len(found):
                    tokens = minwise_tokens(found)
                    rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), (tokens >> np.uint64(16)).astype(np.uint8).tobytes(), _mixed(tokens[slots] ^ salts).view(np.int64)))
                else:
                    rows.append((0, None, None, None))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:], strict=True))], schema=schema)

    return docs.mapInArrow(sketched, "doc_id long, n_shingles long, set_key binary, signature binary, nodes array<long>")


def look_alikes(signatures: np.ndarray, agree: int) -> np.ndarray:
    """For each row the first row of its cluster; rows are linked if ``agree`` or more tokens are equal."""
    first, left = np.arange(len(signatures)), np.arange(len(signatures))
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = np.count_nonzero(signatures[left] == signatures[queue.pop()], axis=1) >= agree
            first[left[near]] = root
            queue.extend(left[near])
            left = left[~near]
    return first


def spanning_links(size: int, links: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Of links between rows 0 to ``size - 1``, those that join what earlier ones left apart: fewer than ``size``."""
    above, kept = list(range(size)), []

    def top(row: int) -> int:
        while above[row] != row:
            above[row] = row = above[above[row]]
        return row

    for a, b in links:
        for one, other in zip(a.tolist(), b.tolist(), strict=True):
            first, second = top(one), top(other)
            if first != second:
                above[first] = second
                kept.append((one, other))
    found = np.array(kept, dtype=np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _branch(ids: np.ndarray, signatures: np.ndarray, similarity: float, agree: int, rng: np.random.Generator, depth: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links found in a node and in the nodes below it."""
    if len(ids) <= SMALL_NODE or depth > MAX_DEPTH:
        first = look_alikes(signatures, agree)
        linked = first != np.arange(len(first))
        yield ids[linked], ids[first[linked]]
        return
    for slot in _chosen(rng, similarity):
        order = np.argsort(signatures[:, slot], kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(signatures[order, slot])) + 1):
            if len(part) > 1:
                yield from _branch(ids[part], signatures[part], similarity, agree, rng, depth + 1)


def _meetings(nodes: DataFrame) -> DataFrame:
    """(meeting, doc_id, signature) of ``nodes`` (node, doc_id, signature): who is compared in one task.

    A node of over NODE_ROWS rows is dealt into parts, and every two parts meet in a
    task of their own.
    """
    parts = F.ceil(F.col("count") / (NODE_ROWS // 2))
    large = nodes.groupBy("node").count().where(F.col("count") > NODE_ROWS).select("node", parts.alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: other != F.col("part"))
    pairs = F.transform(others, lambda other: F.xxhash64("node", F.least("part", other), F.greatest("part", other)))
    dealt = nodes.join(F.broadcast(large), "node", "left").withColumn("part", part)
    return dealt.select(F.explode(F.when(F.col("parts").isNull(), F.array("node")).otherwise(pairs)).alias("meeting"), "doc_id", "signature")


def candidate_links(classes: DataFrame, similarity: float) -> DataFrame:
    """(a, b): documents of ``classes`` (doc_id, signature, nodes) that met in a node and look similar.

    The limit for looking similar lies 3.5 standard errors below the threshold.
    """
    agree = math.floor(TOKENS * similarity - 3.5 * math.sqrt(TOKENS * similarity * (1 - similarity)))
    link_schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in runs(batches, least=2):
            ids = node.column(1).to_numpy()
            signatures = np.frombuffer(b"".join(node.column(2).to_pylist()), np.uint8).reshape(-1, TOKENS)
            rng = np.random.default_rng(node.column(0)[0].as_py() & (2**63 - 1))
            a, b = spanning_links(len(ids), list(_branch(np.arange(len(ids)), signatures, similarity, agree, rng)))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], schema=link_schema)

    nodes = classes.select(F.explode("nodes").alias("node"), "doc_id", "signature")
    return _meetings(nodes).repartition("meeting").sortWithinPartitions("meeting").mapInArrow(linked, "a long, b long")


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its group; linked are those with 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, items = np.unique(np.concatenate(sets), return_inverse=True)
    first, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    ends = np.cumsum(sizes)
    marked = np.zeros(items.max() + 1, bool)
    left_items, left_owner, left = items, owner, len(sets)
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], left = False, left - 1
        queue = [root]
        while queue and left:
            one = queue.pop()
            own = items[ends[one] - sizes[one] : ends[one]]
            marked[own] = True
            common = np.bincount(left_owner[marked[left_items]], minlength=len(sets))
            marked[own] = False
            near = np.flatnonzero(waiting & (100 * common >= percent * (sizes + sizes[one] - common)))
            first[near], waiting[near], left = root, False, left - len(near)
            queue.extend(near)
            if 2 * np.count_nonzero(waiting[left_owner]) < len(left_owner):
                stay = waiting[left_owner]
                left_items, left_owner = left_items[stay], left_owner[stay]
    return first


def confirmed_links(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): links between documents of one group, confirmed on their full sets.

    ``groups`` has (node, component).  A group of over GROUP_DOCUMENTS documents is
    dealt into parts, and every two parts meet in a task of their own.
    """
    half = GROUP_DOCUMENTS // 2
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / half).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    alone = F.col("parts") <= 2
    dealt = groups.join(sizes, "component").select("node", "component", F.when(alone, 1).otherwise(F.col("parts")).cast("long").alias("parts"))
    dealt = dealt.select("node", "component", part.alias("part"), other.alias("other"))
    dealt = dealt.select(F.col("node").alias("doc_id"), F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"))
    dealt = saved(dealt, "meetings")
    link_schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, least=2):
            ids = group.column(1).to_numpy()
            first = similar_sets([shingles(text.as_py(), size) for text in group.column(2)], percent)
            linked = first != np.arange(len(first))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[first[linked]])], schema=link_schema)

    few = dealt.count() <= BROADCAST_MEETINGS
    texts = docs.join(F.broadcast(dealt) if few else dealt, "doc_id").select("meeting", "doc_id", "text")
    return texts.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(confirmed, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, trees: int = TREES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id in the document's group, itself included, and
    ``kept`` marks the document that bears it.  Texts without words are in no group.
    Ids are whole numbers; rows that repeat an id count as one document, and a row
    without an id takes part in no link.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    similarity = percent / 100
    sketches = saved(sketch(docs, shingle_words, similarity, trees), "shingle-sketches")
    classes = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    firsts = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").where("set_key is not null")
    look_alike = connected_components(candidate_links(firsts, similarity))
    linked = connected_components(confirmed_links(docs, look_alike, shingle_words, percent))
    found = classes.join(linked.withColumnRenamed("node", "class_id"), "class_id", "left").select("set_key", F.coalesce("component", "class_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the document with the smallest id stays."""
    found = near_duplicates(docs, shingle_words, percent, id_col=id_col, text_col=text_col)
    dropped = found.where(~F.col("kept")).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti")
