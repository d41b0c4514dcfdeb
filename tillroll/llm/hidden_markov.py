"""A hidden Markov language model that scores whole documents.

The model walks through latent states; each state prefers some classes of words,
and a class yields its words by their frequency. A frequent word has a class
of its own; rare and unknown words share one with words of the same ending.
Three steps make it from the training documents:

1. Words are counted over the corpus, and each document learns the counts of its
   own words. Batches of documents send each distinct word once.
2. Baum-Welch: every pass computes the expected state and transition counts of
   all training documents, in stretches of equal length, and sums them by class.
3. The scaled forward recursion gives each whole document's exact likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import text_batches, words
from tillroll.sources.staging import stored

STATES = 8
PASSES = 6
STRETCH_TOKENS = 64

OWN_CLASSES = 1 << 15
ENDING_CLASSES = 1 << 12
CLASSES = OWN_CLASSES + ENDING_CLASSES
# A word of at least this share of all tokens has a class of its own.
OWN_SHARE = 2.0 ** -17

BATCH_BYTES = 12 << 20
GATHERED_BYTES = 24 << 20
END = np.uint64(1)


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # state
    move: np.ndarray  # state, next state
    emit: np.ndarray  # class, state

    @classmethod
    def initial(cls) -> HiddenMarkovModel:
        """States that last, with slightly different tastes."""
        random = np.random.default_rng(11)
        emit = random.random((CLASSES, STATES)) + 0.5
        move = np.full((STATES, STATES), 0.02 / (STATES - 1))
        np.fill_diagonal(move, 0.98)
        return cls(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> HiddenMarkovModel:
        start, move, emit = start + 0.1, move + 0.1, emit + 0.01
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def expected_counts(model: HiddenMarkovModel, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions over stretches of classes (one a row, -1 after the end)."""
    n, length = stretches.shape
    seen = stretches.T >= 0
    shown = np.where(seen, stretches.T, CLASSES)
    ahead = np.empty((length, n, STATES), dtype=np.float32)
    step = model.move.astype(np.float32)
    # Places after the end tell nothing about the state.
    likely = np.append(model.emit, np.ones((1, STATES)), axis=0).astype(np.float32)[shown]
    now = np.broadcast_to(model.start.astype(np.float32), (n, STATES))
    for t in range(length):
        now = (now @ step if t else now) * likely[t]
        now = now / now.sum(axis=1, keepdims=True)
        ahead[t] = now
    moves = np.zeros((STATES, STATES))
    behind = np.ones((n, STATES), dtype=np.float32)
    for t in range(length - 1, -1, -1):
        both = ahead[t] * behind
        both /= both.sum(axis=1, keepdims=True)
        ahead[t] = both  # the states of this place; its forward part is no longer needed
        if t:
            toward = likely[t] * behind
            scale = ((ahead[t - 1] @ step) * toward).sum(axis=1, keepdims=True)
            moves += (ahead[t - 1].T @ (toward * (seen[t, :, None] / scale))) * step
            behind = toward @ step.T
            behind /= behind.sum(axis=1, keepdims=True)
    classes, states = shown[seen], ahead[seen]
    emitted = np.stack([np.bincount(classes, states[:, s], CLASSES) for s in range(STATES)], axis=1)
    return both.sum(axis=0, dtype=np.float64), moves, emitted


def log_likelihoods(model: HiddenMarkovModel, documents: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each whole class sequence's probability."""
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
    lengths = np.array([len(documents[i]) for i in order])
    classes = np.concatenate([documents[i] for i in order]).astype(np.int64) if order else np.zeros(0, np.int64)
    first = np.cumsum(lengths) - lengths
    total = np.zeros(len(order))
    now = np.broadcast_to(model.start, (len(order), STATES))
    for t in range(int(lengths.max(initial=0))):
        n = int(np.searchsorted(-lengths, -t, "left"))
        now = (now[:n] @ model.move if t else now[:n]) * model.emit[classes[first[:n] + t]]
        scale = now.sum(axis=1)
        total[:n] += np.log(scale)
        now = now / scale[:, None]
    result = np.empty(len(order))
    result[order] = total
    return result


def _coded_words(texts: DataFrame, gatherings: int) -> DataFrame:
    """Batches of documents as numbers of their distinct words, and these words for each gathering."""
    def code(batches):
        import pyarrow as pa

        number = TaskContext.get().partitionId() << 32
        for rows in batches:
            ids, training = rows.column("doc_id").to_numpy(), rows.column("training").to_numpy(zero_copy_only=False)
            for start, stop, data, offsets in text_batches(rows.column("text"), BATCH_BYTES):
                parts = [*words(data, offsets)]
                n = stop - start
                hashes = np.concatenate([*(p[0] for p in parts), np.full(n, END)])
                owner = np.concatenate([*(p[1] for p in parts), np.arange(n)])
                endings = np.concatenate([*(p[3] for p in parts), np.zeros(n, np.uint64)]).astype(np.uint16)
                order = np.argsort(owner, kind="stable")
                hashes, owner, endings = hashes[order], owner[order], endings[order]
                _, first, codes = np.unique(hashes, return_index=True, return_inverse=True)
                # Words in order of their gathering, so that the answers can be put side by side.
                turn = np.argsort(hashes[first] % np.uint64(gatherings), kind="stable")
                place = np.empty_like(turn)
                place[turn] = np.arange(len(turn))
                first, codes = first[turn], place[codes]
                counts = np.bincount(codes, training[start:stop][owner], len(first)).astype(np.uint32)
                gathering = (hashes[first] % np.uint64(gatherings)).astype(np.int64)
                edges = np.searchsorted(gathering, np.arange(gatherings + 1))
                out = [(number, -1, ids[start:stop].tobytes(), np.bincount(owner, minlength=n).astype(np.uint32).tobytes(),
                        training[start:stop].tobytes(), codes.astype(np.uint32).tobytes(), int(counts.sum()))]
                out += [(number, g, hashes[first[a:b]].tobytes(), counts[a:b].tobytes(), endings[first[a:b]].tobytes(), None, 0)
                        for g, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), *[pa.binary()] * 4, pa.int64()))],
                    ["batch", "gathering", "a", "b", "c", "d", "tokens"])
                number += 1

    return texts.mapInArrow(code, "batch long, gathering long, a binary, b binary, c binary, d binary, tokens long")


def _corpus_counts(coded: DataFrame, train_tokens: int) -> DataFrame:
    """For each batch and gathering, its words' ``counts`` over the corpus and ``classes``; and,
    with ``batch`` -1, each gathering's distinct words and tokens of each class."""
    def count(rows):
        import pandas as pd

        parts = [np.frombuffer(x, dtype=np.uint64) for x in rows["a"]]
        hashes, first, same = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        counts = np.bincount(same, np.concatenate([np.frombuffer(x, dtype=np.uint32) for x in rows["b"]])).astype(np.int64)
        endings = np.concatenate([np.frombuffer(x, dtype=np.uint16) for x in rows["c"]])[first].astype(np.uint64)
        mixed = (endings + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)
        classes = np.where(counts >= max(2.0, OWN_SHARE * train_tokens), hashes >> np.uint64(49),
                           np.uint64(OWN_CLASSES) + mixed).astype(np.uint16)
        stop = np.cumsum([len(p) for p in parts])
        out = [(b, g, counts[same[i - len(p):i]].tobytes(), classes[same[i - len(p):i]].tobytes())
               for b, g, p, i in zip(rows["batch"], rows["gathering"], parts, stop)]
        known = counts > 0
        out.append((-1, int(rows["gathering"].iloc[0]), np.bincount(classes[known], minlength=CLASSES).tobytes(),
                    np.bincount(classes, counts, CLASSES).astype(np.int64).tobytes()))
        return pd.DataFrame(out, columns=["batch", "gathering", "counts", "classes"])

    asked = coded.filter("gathering >= 0").select("batch", "gathering", "a", "b", "c")
    return asked.groupBy("gathering").applyInPandas(count, "batch long, gathering long, counts binary, classes binary")


def _documents(coded: DataFrame, counted: DataFrame, train_tokens: int, distinct: np.ndarray, tokens: np.ndarray) -> DataFrame:
    """Each document's word classes, and all of its score that doesn't depend on the states."""
    vocabulary = int(distinct.sum())
    by_class = np.log10(tokens + distinct + 1.0)

    def join(rows, answers):
        import pandas as pd

        answers = answers.sort_values("gathering")
        counts = np.concatenate([np.frombuffer(x, dtype=np.int64) for x in answers["counts"]])
        classes = np.concatenate([np.frombuffer(x, dtype=np.uint16) for x in answers["classes"]])
        row = rows.iloc[0]
        lengths, codes = np.frombuffer(row["b"], dtype=np.uint32), np.frombuffer(row["d"], dtype=np.uint32)
        ends = np.cumsum(lengths, dtype=np.int64)
        sums = lambda x: np.add.reduceat(x[codes], ends - lengths.astype(np.int64))
        common = np.log10(counts + 1.0)
        shown = classes[codes]
        return pd.DataFrame({
            "doc_id": np.frombuffer(row["a"], dtype=np.int64), "held_out": ~np.frombuffer(row["c"], dtype=bool),
            "n_tokens": lengths.astype(np.int64), "n_known": sums((counts > 0).astype(np.int64)),
            "base_score": sums(common) - lengths * np.log10(train_tokens + vocabulary + 1.0),
            "word_score": sums(common - by_class[classes]),
            "classes": [shown[e - n:e].tobytes() for e, n in zip(ends.tolist(), lengths.tolist())]})

    return coded.filter("gathering < 0").groupBy("batch").cogroup(counted.filter("batch >= 0").groupBy("batch")).applyInPandas(
        join, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, word_score double, classes binary")


def train(documents: DataFrame, passes: int = PASSES) -> HiddenMarkovModel:
    """Baum-Welch over all training documents, given by their ``classes``."""
    model = HiddenMarkovModel.initial()
    spark = documents.sparkSession
    columns = [f"s{s}" for s in range(STATES)]

    for _ in range(passes):
        shared = spark.sparkContext.broadcast(model)

        def count(batches):
            import pandas as pd

            starts, moves, emitted = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
            for rows in batches:
                parts = []
                for held in rows["classes"]:
                    part = np.frombuffer(held, dtype=np.uint16)
                    padded = np.full(-(-len(part) // STRETCH_TOKENS) * STRETCH_TOKENS, -1, dtype=np.int32)
                    padded[:len(part)] = part
                    parts.append(padded)
                stretches = np.concatenate(parts).reshape(-1, STRETCH_TOKENS) if parts else np.zeros((0, STRETCH_TOKENS), np.int32)
                for i in range(0, len(stretches), 8192):
                    a, b, c = expected_counts(shared.value, stretches[i:i + 8192])
                    starts, moves, emitted = starts + a, moves + b, emitted + c
            used = np.flatnonzero(emitted.any(axis=1))
            keys = np.concatenate([[-1], -2 - np.arange(STATES), used])
            yield pd.DataFrame(np.concatenate([starts[None], moves, emitted[used]]), columns=columns).assign(key=keys)

        sums = documents.filter("not held_out").select("classes").mapInPandas(
            count, ", ".join(f"{c} double" for c in columns) + ", key long").groupBy("key").agg(*[F.sum(c).alias(c) for c in columns])
        found = sums.toPandas()  # a row for each class and state at most
        keys, values = found["key"].to_numpy(), found[columns].to_numpy()
        emit, move, start = np.zeros((CLASSES, STATES)), np.zeros((STATES, STATES)), np.zeros(STATES)
        emit[keys[keys >= 0]] = values[keys >= 0]
        move[-2 - keys[keys < -1]] = values[keys < -1]
        start[:] = values[keys == -1].sum(axis=0)
        model = HiddenMarkovModel.from_counts(start, move, emit)
        shared.unpersist()
    return model


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Train on the documents that ``training`` selects, and score all.

    Words are separated by ASCII white space, A-Z counts as a-z, and an end
    token closes each document. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by word frequencies alone, each count raised by one)
    and ``score`` (log10 probability by the model). A null text is empty.
    ``doc_id`` is a long; repeated rows count and are scored each.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    gatherings = min(255, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GATHERED_BYTES + 1)
    coded = stored(_coded_words(texts, gatherings), "coded-words")
    train_tokens = coded.agg(F.sum("tokens")).first()[0] or 0
    counted = stored(_corpus_counts(coded, train_tokens), "corpus-counts")
    distinct, tokens = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counted.filter("batch < 0").toLocalIterator():  # one row for each gathering
        distinct += np.frombuffer(row["counts"], dtype=np.int64)
        tokens += np.frombuffer(row["classes"], dtype=np.int64)
    documents = stored(_documents(coded, counted, train_tokens, distinct, tokens), "coded-documents")
    shared = docs.sparkSession.sparkContext.broadcast(train(documents))

    def score(batches):
        for rows in batches:
            states = log_likelihoods(shared.value, [np.frombuffer(c, dtype=np.uint16) for c in rows["classes"]])
            yield rows.drop(columns=["classes", "word_score"]).assign(
                score=rows["word_score"] + states / np.log(10), train_tokens=train_tokens)

    return documents.mapInPandas(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                        "base_score double, score double")
