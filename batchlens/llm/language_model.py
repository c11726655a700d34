"""Log-probabilities of whole texts under a gated recurrent language model.

The vocabulary is open and far too large for one softmax, so the output is factored
into classes: the most frequent words are classes of their own, the others fall into
classes by their last two letters.  The probability of a word is that of its class,
given all words before it, times the word's share of its class.  The recurrent network
predicts the class, first its group of classes, then the class inside it.  It learns from every training document: tasks train on the documents
they read, and their weights are averaged between rounds.  The shares come from counts over all training documents, which
stay in a distributed table: only the most frequent words go to every task, and the
rest of each document's words find their counts by a join.

Words are runs of anything but ASCII white space, with A-Z in lower case.  Each text
ends with an end token.  A word that was never counted has the share of one that is
seen next: 1 / (count of the class + its distinct words + 1).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.scratch import saved

# Words with a class of their own, endings with a class, and words whose counts go to every task.
TOP_WORDS = 128
TOP_ENDINGS = 110
FREQUENT_WORDS = 100_000

HIDDEN = 32
WINDOW = 32

# Streams of text that the network reads side by side, and tokens that a task lays out in them at a time.
STREAMS = 128
LAID_OUT_TOKENS = 1_000_000
# Classes that are predicted together, once their group is.
GROUP_CLASSES = 16

# A task trains on this many tokens at least; a corpus with fewer is read again until it gave as many.
TASK_TOKENS = 2_000_000
# The documents are dealt into so many shares; each round ends before one of these.  A short first round keeps the tasks together.
SHARES = 16
ROUND_ENDS = (1, 4, 9, 16)
# Tasks that add up weights before the driver does.
ADDING_TASKS = 16

# Documents that a task splits into words at a time, and documents it scores side by side.
SPLIT_DOCUMENTS = 2_000
BATCH_DOCUMENTS = 10_000


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, then an empty one for its end; a null text has no words."""
    closed = pc.binary_join_element_wise(texts.fill_null(""), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(closed)))


def _hashes_and_endings(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and its last two bytes as a number."""
    spelled = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled)) ^ np.uint64(1 << 63)
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False)
    letters = np.frombuffer(b"\0\0" + b"".join(spelled), np.uint8).astype(np.int64)
    last = np.cumsum(lengths) + 1
    return hashes.view(np.int64), np.where(lengths > 1, letters[last - 1] << 8, 0) + np.where(lengths > 0, letters[last], 0)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, count) over a column of texts; words are 64-bit hashes, and tasks count before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = split_words(batch.column(0)).flatten().value_counts()
            found = found.filter(pc.not_equal(found.field("values"), ""))
            hashes, endings = _hashes_and_endings(found.field("values"))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(endings, pa.int32()), found.field("counts")], names=["word", "ending", "count"])

    return texts.mapInArrow(counted, "word long, ending int, count long").groupBy("word", "ending").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Classes:
    """How words fall into classes, and what the tasks know of counts.

    Class 0 is the end token.  ``frequent`` holds sorted hashes, ``counts`` their
    counts, ``own`` their class or -1.  ``by_ending`` maps the last two bytes to a
    class; ``shares`` has log10 of what a count in each class is divided by.
    """

    frequent: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    by_ending: np.ndarray
    shares: np.ndarray
    end_count: int
    train_tokens: int
    distinct: int

    @staticmethod
    def build(counts: DataFrame, documents: int) -> Classes:
        top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).toPandas()
        endings = counts.groupBy("ending").agg(F.sum("count").alias("count"), F.count("*").alias("words")).toPandas()  # at most 65,536 rows
        mass, kinds = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        mass[endings["ending"]], kinds[endings["ending"]] = endings["count"], endings["words"]
        own = top.head(TOP_WORDS)
        rest, rest_kinds = mass.copy(), kinds.copy()
        np.subtract.at(rest, own["ending"].to_numpy(np.int64), own["count"].to_numpy(np.int64))
        np.subtract.at(rest_kinds, own["ending"].to_numpy(np.int64), 1)
        by_ending = np.full(1 << 16, 1 + len(own), np.int16)  # the class of rare endings
        by_ending[np.argsort(-rest, kind="stable")[:TOP_ENDINGS]] = 2 + len(own) + np.arange(TOP_ENDINGS)
        size = 2 + len(own) + TOP_ENDINGS
        shared = np.bincount(by_ending, rest, size) + np.bincount(by_ending, rest_kinds, size) + 1
        shared[0], shared[1 : 1 + len(own)] = documents + 1, own["count"] + 1
        order = np.argsort(top["word"].to_numpy(np.int64))
        own_class = np.where(np.arange(len(top)) < len(own), 1 + np.arange(len(top)), -1)
        return Classes(top["word"].to_numpy(np.int64)[order], top["count"].to_numpy(np.int64)[order], own_class[order].astype(np.int16), by_ending, np.log10(shared), documents, int(mass.sum()) + documents, int(kinds.sum()) + (documents > 0))


@dataclass(frozen=True)
class Tokens:
    """The words of some texts and their end tokens, one after the other; text i begins at ``starts[i]``.

    ``counts`` is -1 where the tasks don't know the count of a word.
    """

    starts: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray

    @staticmethod
    def of(texts: pa.Array, known: Classes) -> Tokens:
        cut = split_words(texts)
        found = cut.flatten().dictionary_encode()
        hashes, endings = _hashes_and_endings(found.dictionary)
        classes, counts = known.by_ending[endings], np.full(len(hashes), -1)
        if len(known.frequent):
            at = np.minimum(np.searchsorted(known.frequent, hashes), len(known.frequent) - 1)
            common = known.frequent[at] == hashes
            counts = np.where(common, known.counts[at], -1)
            classes = np.where(common & (known.own[at] >= 0), known.own[at], classes)
        end = pc.equal(found.dictionary, "").to_numpy(zero_copy_only=False)
        classes[end], counts[end] = 0, known.end_count
        word = found.indices.to_numpy()
        return Tokens(cut.offsets.to_numpy()[:-1], classes[word], counts[word], hashes[word])

    def by_text(self) -> list[np.ndarray]:
        """The classes of each text."""
        return np.split(self.classes, self.starts[1:])


def _read(texts: pa.Array, known: Classes) -> Iterator[Tokens]:
    for start in range(0, len(texts), SPLIT_DOCUMENTS):
        yield Tokens.of(texts.slice(start, SPLIT_DOCUMENTS), known)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _chances(logits: np.ndarray) -> np.ndarray:
    """The softmax of each row, in place; logits beyond 40 count as 40."""
    np.clip(logits, -40, 40, out=logits)
    np.exp(logits, out=logits)
    logits *= 1 / (logits @ np.ones((logits.shape[1], 1), logits.dtype))
    return logits


@dataclass
class GatedNetwork:
    """A gated recurrent unit that reads a class and predicts the next; ``inputs`` has a row per class.

    The state is empty before a text, and the end token empties it again.  A prediction
    has two steps, each with its own softmax: the group of the class, by ``groups``, and the
    class inside it, by the group's part of ``output``.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    groups: np.ndarray
    group_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @staticmethod
    def new(classes: int, hidden: int = HIDDEN, seed: int = 7) -> GatedNetwork:
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        groups = -(-classes // GROUP_CLASSES)
        unused = np.arange(groups * GROUP_CLASSES).reshape(groups, GROUP_CLASSES) >= classes
        bias = np.where(unused, -20, 0).astype(np.float32)
        return GatedNetwork(draw(classes, 3 * hidden), draw(hidden, 3 * hidden), draw(hidden, groups), np.zeros(groups, np.float32), draw(groups, hidden, GROUP_CLASSES), bias)

    def step(self, state: np.ndarray, read: np.ndarray) -> np.ndarray:
        own, back = self.inputs[read], state @ self.recurrent
        return _advanced(state, own, back, np.empty_like(own[:, : 2 * state.shape[1]]), np.empty_like(state), np.empty_like(state))

    def log10_sums(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """For each text, given as classes up to its end token, the log10 probability of the classes.

        Texts advance together, longest first, window by window; states carry over.
        """
        sums = np.zeros(len(texts))
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        flat, firsts = np.concatenate([texts[i] for i in order]), np.cumsum(lengths) - lengths
        state, read = np.zeros((len(texts), self.recurrent.shape[0]), np.float32), np.zeros(len(texts), np.int64)
        start = 0
        while (active := int(np.searchsorted(-lengths, -start, side="left"))) > 0:
            states, nexts, owners = [], [], []
            while active and sum(map(len, nexts)) < 32_768 and len(nexts) < 16 * WINDOW:
                if start:
                    state = self.step(state[:active], read[:active])
                states.append(state[:active])
                read = flat[firsts[:active] + start]
                nexts.append(read)
                owners.append(order[:active])
                start += 1
                active = int(np.searchsorted(-lengths, -start, side="left"))
            order_by_group, group, member = _by_group(np.concatenate(nexts))
            picked = np.ones(len(group))
            for rows, chances, wanted in self._predictions(np.concatenate(states)[order_by_group], group, member):
                picked[rows] *= chances[np.arange(len(chances)), wanted]
            sums += np.bincount(np.concatenate(owners)[order_by_group], np.log10(np.maximum(picked, 1e-75)), len(texts))
        return sums

    def _predictions(self, states: np.ndarray, group: np.ndarray, member: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """(rows, chances, wanted): of all groups for all rows, then of the classes in each group; rows are sorted by the next group."""
        yield slice(None), _chances(states @ self.groups + self.group_bias), group
        ends = np.cumsum(np.bincount(group, minlength=len(self.output)))
        for output, bias, start, end in zip(self.output, self.bias, np.append(0, ends[:-1]), ends, strict=True):
            yield slice(start, end), _chances(states[start:end] @ output + bias), member[start:end]

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.groups, self.group_bias, self.output, self.bias]

    def train(self, texts: Iterable[np.ndarray], expected: int, paces: tuple[float, float] = (1.0, 0.0), passes: int = 1, rate: float = 0.008) -> int:
        """Truncated backpropagation over every token of ``texts``; gives their number, of which ``expected`` is a guess.

        Texts are laid out in parallel streams that carry their state on; the last one is
        filled up from the start.  The pace goes from the first of ``paces`` to the second.
        """
        weights = self.weights()
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        update = seen = 0
        for flat in _laid_out(texts):
            length = -(-len(flat) // STREAMS)
            nexts = np.resize(flat, (STREAMS, length))
            reads = np.resize(np.roll(flat, 1), (STREAMS, length))  # the last token is an end token, and a text starts after one
            for turn in range(passes):
                state = np.zeros((STREAMS, self.recurrent.shape[0]), np.float32)
                for at in range(0, length, WINDOW):
                    window = slice(at, at + WINDOW)
                    gradients, state = self._gradients(state, reads[:, window].T, nexts[:, window].T)
                    update += 1
                    done = min(1.0, (seen + len(flat) * (turn + at / length) / passes) / expected)
                    pace = rate * (paces[0] + done * (paces[1] - paces[0]))
                    for w, g, m, v in zip(weights, gradients, first, second, strict=True):
                        np.clip(g, -1, 1, out=g)
                        m += 0.1 * (g - m)
                        v += 0.01 * (g * g - v)
                        w -= pace * (m / (1 - 0.9**update)) / (np.sqrt(v / (1 - 0.99**update)) + 1e-7)
            seen += len(flat)
        return seen

    def _gradients(self, state: np.ndarray, reads: np.ndarray, nexts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Gradients of the mean loss over a window (steps by streams), and the state after it."""
        steps, streams, n = *reads.shape, state.shape[1]
        own, back = self.inputs[reads], np.empty((steps, streams, 3 * n), state.dtype)
        gates, fresh, states = np.empty_like(own[..., : 2 * n]), np.empty((steps, streams, n), state.dtype), np.empty((steps + 1, streams, n), state.dtype)
        states[0] = state
        emptied = [np.flatnonzero(read == 0) for read in reads]  # a text's first prediction is made from an empty state
        for i in range(steps):
            np.matmul(states[i], self.recurrent, out=back[i])
            _advanced(states[i], own[i], back[i], gates[i], fresh[i], states[i + 1])[emptied[i]] = 0
        before, update, reset, back = states[:-1], gates[..., :n], gates[..., n:], back[..., 2 * n :]
        order, group, member = _by_group(nexts.ravel())
        flat = states[1:].reshape(-1, n)[order]
        output, bias, below = [], [], None
        for rows, chances, wanted in self._predictions(flat, group, member):
            chances[np.arange(len(chances)), wanted] -= 1
            chances *= 1 / nexts.size
            output.append(flat[rows].T @ chances)
            bias.append(chances.sum(axis=0))
            if below is None:  # all groups
                below = chances @ self.groups.T
            else:
                below[rows] += chances @ self.output[len(output) - 2].T
        totals = np.empty_like(fresh)
        totals.reshape(-1, n)[order] = below
        # what a change of the state does to the update gate, the reset gate, the fresh state and what it takes from the old one
        stay, slopes = 1 - update, np.empty_like(own)
        to_fresh = fresh * fresh
        np.subtract(1, to_fresh, out=to_fresh)
        to_fresh *= update
        to_update, to_reset, to_back = slopes[..., :n], slopes[..., n : 2 * n], slopes[..., 2 * n :]
        np.subtract(fresh, before, out=to_update)
        to_update *= update
        to_update *= stay
        np.multiply(to_fresh, reset, out=to_back)
        np.subtract(1, reset, out=to_reset)
        to_reset *= back
        to_reset *= to_back
        carried, backward = np.zeros_like(state), np.ascontiguousarray(self.recurrent.T)
        for i in range(steps - 1, -1, -1):
            total = totals[i]
            total += carried
            total[emptied[i]] = 0
            slopes[i].reshape(-1, 3, n)[...] *= total[:, None]
            np.matmul(slopes[i], backward, out=carried)
            carried += total * stay[i]
        recurrent = before.reshape(-1, n).T @ slopes.reshape(-1, 3 * n)
        np.multiply(totals, to_fresh, out=to_back)
        order = np.argsort(reads.ravel().astype(np.int16), kind="stable")
        read = reads.ravel()[order]
        starts = np.flatnonzero(np.diff(read, prepend=-1))
        inputs = np.zeros_like(self.inputs)
        inputs[read[starts]] = np.add.reduceat(slopes.reshape(-1, 3 * n)[order], starts)
        return [inputs, recurrent, output[0], bias[0], np.stack(output[1:]), np.stack(bias[1:])], states[-1]


def _advanced(state: np.ndarray, own: np.ndarray, back: np.ndarray, gates: np.ndarray, fresh: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The state after a step, in ``after``; ``own`` comes from the class read, ``back`` from the state."""
    n = state.shape[1]
    _sigmoid(np.add(own[:, : 2 * n], back[:, : 2 * n], out=gates))
    np.multiply(gates[:, n:], back[:, 2 * n :], out=fresh)
    fresh += own[:, 2 * n :]
    np.tanh(fresh, out=fresh)
    np.subtract(fresh, state, out=after)
    after *= gates[:, :n]
    after += state
    return after


def _by_group(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, group, member): the order that sorts classes by group, and both parts of each class in that order."""
    group = classes // GROUP_CLASSES
    order = np.argsort(group.astype(np.int16), kind="stable")
    return order, group[order], classes[order] % GROUP_CLASSES


def _laid_out(texts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """The texts joined, about LAID_OUT_TOKENS at a time."""
    held, tokens = [], 0
    for text in texts:
        held.append(text)
        tokens += len(text)
        if tokens >= LAID_OUT_TOKENS:
            yield np.concatenate(held)
            held, tokens = [], 0
    if held:
        yield np.concatenate(held)


def fit_network(texts: DataFrame, classes: Classes) -> GatedNetwork:
    """A network trained on every document of ``texts`` (doc_id, text).

    Each round takes its share of the documents.  Tasks start from the same weights, and
    their results are averaged by the tokens behind them.
    """
    known = texts.sparkSession.sparkContext.broadcast(classes)
    tasks = max(1, classes.train_tokens // TASK_TOKENS)
    passes = -(-TASK_TOKENS // max(1, classes.train_tokens))
    network, start = GatedNetwork.new(len(classes.shares)), 0

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = 0, 0.0
        for batch in batches:
            for n, weights in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens, total = tokens + n, total + np.frombuffer(weights.as_py())
        if tokens:
            yield pa.RecordBatch.from_pydict({"tokens": [tokens], "weights": [total.tobytes()]})

    for end in ROUND_ENDS if tasks > 1 else (SHARES,):
        expected = max(1, classes.train_tokens * (end - start) // SHARES // tasks)
        paces = (1 - start / SHARES, 1 - end / SHARES)

        def trained(batches: Iterator[pa.RecordBatch], network: GatedNetwork = network, expected: int = expected, paces: tuple[float, float] = paces) -> Iterator[pa.RecordBatch]:
            texts = (text for batch in batches for tokens in _read(batch.column(0), known.value) for text in tokens.by_text())
            tokens = network.train(texts, expected, paces, passes)
            if tokens:
                weights = np.concatenate([w.ravel() for w in network.weights()]).astype(float) * tokens
                yield pa.RecordBatch.from_pydict({"tokens": [tokens], "weights": [weights.tobytes()]})

        share = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))
        results = texts.where((share >= start) & (share < end)).select("text").coalesce(tasks).mapInArrow(trained, "tokens long, weights binary")
        sums = results.repartition(ADDING_TASKS).mapInArrow(added, "tokens long, weights binary").collect()  # a row per adding task at most
        if sums:
            mean = sum(np.frombuffer(r["weights"]) for r in sums) / sum(r["tokens"] for r in sums)
            cuts = np.cumsum([w.size for w in network.weights()])[:-1]
            network = GatedNetwork(*(new.reshape(old.shape).astype(np.float32) for new, old in zip(np.split(mean, cuts), network.weights(), strict=True)))
        start = end
    return network


def score(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``training`` has the documents to learn from.  ``score`` is the model's log10
    probability of the whole text, ``base_score`` that of single words by their
    smoothed counts alone.  A null or empty text is its end token.  Repeated rows are
    scored each; without training documents every word is unknown.
    """
    texts = training.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = saved(count_words(texts.select("text")), "word-counts")
    documents = texts.count()
    classes = Classes.build(counts, documents)
    network = fit_network(texts, classes)
    shared = docs.sparkSession.sparkContext.broadcast((classes, network))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, network = shared.value
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_DOCUMENTS):
                batch = whole.slice(start, BATCH_DOCUMENTS)
                ids, sums, rare = [], [], []
                for tokens in _read(batch.column(1), classes):
                    common = tokens.counts >= 0
                    lengths, unknown = (np.add.reduceat(x.astype(np.int64), tokens.starts) for x in (np.ones(len(common)), ~common))
                    known = np.add.reduceat((tokens.counts > 0).astype(np.int64), tokens.starts)
                    logs = np.add.reduceat(np.where(common, np.log10(np.maximum(tokens.counts, 0) + 1), 0), tokens.starts)
                    ids += tokens.by_text()
                    sums.append((lengths, known, logs, np.add.reduceat(classes.shares[tokens.classes], tokens.starts)))
                    rare.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(unknown)).astype(np.int32), tokens.hashes[~common]))
                lengths, known, logs, shares = map(np.concatenate, zip(*sums, strict=True))
                rows = np.arange(row, row + len(ids))
                row += len(ids)
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (rows, lengths, known, logs, network.log10_sums(ids) - shares)), pa.concat_arrays(rare)], names=["doc_id", "row", "n_tokens", "n_known", "logs", "classes", "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    parts = saved(docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(scored, f"doc_id {kind}, row long, n_tokens long, n_known long, logs double, classes double, rare array<long>"), "text-scores")
    rare = parts.select("row", F.explode("rare").alias("word")).join(counts.select("word", "count"), "word").groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    whole = float(np.log10(classes.train_tokens + classes.distinct + 1))
    return parts.drop("rare").join(rare, "row", "left").select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(classes.train_tokens).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * whole).alias("base_score"), (logs + F.col("classes")).alias("score"))
