"""A quality classifier learned from graded documents.

Ordinal cumulative-link regression: each document has one score, the sum of its
words' weights, and ordered thresholds cut the scores into grades. All grades
share the weights, and words are hashed to a fixed number of them. The model gives every document its expected grade and the probability of reaching a
wanted one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import join_stored
from tillroll.llm.words import text_batches, words
from tillroll.sources.staging import stored

WEIGHT_BITS = 18
TRAINING_ROWS = 12_000
EPOCHS = 12
# Weights of words found in fewer training documents stay 0.
LEAST_DOCUMENTS = 4
# Texts whose features are found at once.
BATCH_BYTES = 4 << 20
# Documents less likely than this to have the highest grade are rejected.
LEAST_PROBABILITY = 0.5


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probabilities of at least grade 1, 2, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -60, 60)))


def _numbers(codes: np.ndarray, kind: int) -> np.ndarray:
    """Weight numbers of small codes, apart for each kind of feature."""
    mixed = (codes + np.uint64(kind << 40)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - WEIGHT_BITS)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, weight number, value) of texts given as bytes and starts, in order of the text.

    A text's features are its words, their beginnings and endings (which tell
    word families, marks and alphabets apart on words never seen) and words
    that repeat the one before. The value grows with the logarithm of how
    often a text has the feature; a text's values have about unit length.
    """
    found = [np.zeros(0, dtype=np.uint64)]
    for hashes, texts, heads, tails in words(data, offsets):
        texts = texts.astype(np.uint64) << np.uint64(WEIGHT_BITS)
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1]))
        found += [texts | hashes >> np.uint64(64 - WEIGHT_BITS), texts | _numbers(heads, 1), texts | _numbers(tails, 2),
                  texts[again] | _numbers(np.zeros(1, np.uint64), 3)]
    pairs = np.sort(np.concatenate(found))
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    times = np.diff(np.append(first, len(pairs)))
    texts = (pairs[first] >> np.uint64(WEIGHT_BITS)).astype(np.int64)
    values = (1 + np.log(times)) / np.sqrt(np.maximum(1, np.bincount(texts, minlength=len(offsets) - 1)))[texts]
    return texts, (pairs[first] & np.uint64((1 << WEIGHT_BITS) - 1)).astype(np.int32), values.astype(np.float32)


def fit_grades(features: list[np.ndarray], values: list[np.ndarray], grades: np.ndarray, n_grades: int) -> GradeModel:
    """Fit weights and thresholds by adaptive gradient steps on small batches."""
    size = 1 << WEIGHT_BITS
    seen = np.zeros(size, dtype=np.int64)
    for used in features:
        seen[used] += 1
    model = GradeModel(np.zeros(size), np.arange(n_grades - 1) - (n_grades - 2) / 2.0)
    if not len(features):
        return model
    squares, bound_squares = np.full(size, 1e-6), np.full(n_grades - 1, 1e-6)
    random = np.random.default_rng(7)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -60, 60)))
    for epoch in range(EPOCHS):
        for rows in np.array_split(random.permutation(len(features)), max(1, len(features) // 64)):
            lengths = np.array([len(features[i]) for i in rows])
            texts, used = np.repeat(np.arange(len(rows)), lengths), np.concatenate([features[i] for i in rows])
            value = np.concatenate([values[i] for i in rows])
            scores = np.bincount(texts, model.weights[used] * value, len(rows))
            bounds = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
            grade = grades[rows]
            above, below = logistic(bounds[grade + 1] - scores), logistic(bounds[grade] - scores)
            step = np.bincount(used, (above + below - 1)[texts] * value, size) * (seen >= LEAST_DOCUMENTS) / len(rows)
            changed = np.flatnonzero(step)
            squares[changed] += step[changed] ** 2
            model.weights[changed] += 0.5 * step[changed] / np.sqrt(squares[changed])
            likely = np.maximum(above - below, 1e-9)
            move = np.zeros(n_grades + 1)
            np.add.at(move, grade + 1, above * (1 - above) / likely)
            np.add.at(move, grade, -below * (1 - below) / likely)
            move = move[1:-1] / len(rows)
            bound_squares += move ** 2
            model.thresholds = np.sort(model.thresholds + 0.1 * move / np.sqrt(bound_squares))
    return model


def train_grades(docs: DataFrame, graded: DataFrame, n_grades: int, rows: int = TRAINING_ROWS) -> GradeModel:
    """Fit the model on at most ``rows`` graded documents, chosen by a hash of their id.

    ``graded`` has ``doc_id`` and ``grade`` (0 to ``n_grades`` - 1; others are
    left out). Without any graded document every score is 0.
    """
    chosen = stored(graded.filter(F.col("grade").between(0, n_grades - 1)).select(F.col("doc_id").alias("graded_id"), F.col("grade").cast("int"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "graded")
    texts = join_stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), chosen,
                        F.col("doc_id") == F.col("graded_id"), "inner").select("text", "grade")

    def featurize(batches):
        import pyarrow as pa

        for batch in batches:
            for start, stop, data, offsets in text_batches(batch.column("text"), BATCH_BYTES):
                texts, features, values = word_features(data, offsets)
                ends = np.searchsorted(texts, np.arange(stop - start), "right").tolist()
                parts = [pa.array([x[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary())
                         for x in (features, values.astype(np.float16))]
                yield pa.RecordBatch.from_arrays([*parts, batch.column("grade").slice(start, stop - start)],
                                                 ["features", "values", "grade"])

    sample = texts.mapInArrow(featurize, "features binary, values binary, grade int").orderBy(F.xxhash64("features"), "features").limit(rows).toArrow()
    features = [np.frombuffer(x, dtype=np.int32) for x in sample["features"].to_pylist()]
    values = [np.frombuffer(x, dtype=np.float16) for x in sample["values"].to_pylist()]
    return fit_grades(features, values, sample["grade"].to_numpy().astype(np.int64), n_grades)


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``top_probability`` (of the highest grade).

    Whole texts are scored; a null text counts as empty. Repeated rows are
    scored alike and other columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches):
        import pyarrow as pa

        for batch in batches:
            for start, stop, data, offsets in text_batches(batch.column("text"), BATCH_BYTES):
                texts, features, values = word_features(data, offsets)
                reach = shared.value.reach(np.bincount(texts, shared.value.weights[features] * values, stop - start))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start), pa.array(reach.sum(axis=1)), pa.array(reach[:, -1])],
                    ["doc_id", "expected_grade", "top_probability"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        grade, f"doc_id {kind}, expected_grade double, top_probability double")


def label_grade(quality: Column, toxic: Column) -> Column:
    """Grade of a labelled document: 0 toxic, 1 poor, 2 good; null if its quality is unknown."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = LEAST_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` whose probability of the highest grade is at least ``least``.

    The model is trained on the documents among ``docs`` that ``labels``
    (``doc_id``, ``quality``, ``toxic``) covers.
    """
    graded = labels.select("doc_id", label_grade(F.col("quality"), F.col("toxic")).alias("grade"))
    scored = grade_documents(docs, train_grades(docs, graded, 3))
    rejected = stored(scored.filter(F.col("top_probability") < least).select(F.col("doc_id").alias("rejected_id")).distinct(),
                      "rejected")
    rows = docs.select(F.struct("*").alias("row"))
    return join_stored(rows, rejected, F.col("row.doc_id") == F.col("rejected_id"), "left_anti").select("row.*")
