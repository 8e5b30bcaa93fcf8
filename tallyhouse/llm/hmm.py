"""Text likelihoods from a hidden Markov language model.

A word is produced in two steps: the hidden state picks one of ``CLASSES`` word classes (a hash of
the word), and the class picks the word in proportion to its smoothed count. The second step does
not depend on the state, so the forward recursion only needs a table of states by classes,
whatever the vocabulary. Baum-Welch counts are summed over all tasks. Counts of the most frequent words, a
bounded number, travel to the tasks; all other words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches, slices, slices_by_length, stored, word_hashes
from tallyhouse.operators.loads import materialize

CLASSES = 1 << 15
STATES = 8
# Classes whose Baum-Welch counts travel in one row.
PART = 1 << 6
# Most words whose counts are sent to every task.
FREQUENT = 1 << 17
# The end of a text, counted as one more word.
END = np.uint64(0)


@dataclass
class Model:
    """Start and transition probabilities, and each class's probability per state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each ended by ``END``, and the bounds of every text."""
    words, bounds, _ = word_hashes(column)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def word_class(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(49)).astype(np.int64)


def step_order(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay texts side by side so that one step of all of them is a slice.

    Returns the position of each laid-out token in the original order, the first position of
    every step, and the texts from longest to shortest. Texts that have ended drop off the back.
    """
    lengths = np.diff(bounds)
    texts = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(texts), np.int64)
    rank[texts] = np.arange(len(texts))
    active = np.searchsorted(-lengths[texts], -np.arange(lengths.max()), "left")
    first = np.concatenate(([0], np.cumsum(active)))
    step = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
    place = np.empty(bounds[-1], np.int64)
    place[first[step] + np.repeat(rank, lengths)] = np.arange(bounds[-1])
    return place, first, texts


def forward(model: Model, classes: np.ndarray,
            first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward probabilities, scales, and emissions divided by them, for classes in step
    order."""
    emits = model.emits.take(classes, axis=0)
    states, scales = np.empty_like(emits), np.empty(len(classes), emits.dtype)
    # Gives every state the sum of all, which is faster to divide by than a single column.
    ones = np.ones_like(model.moves)
    steps, before = first.tolist(), None
    for lo, hi in zip(steps[:-1], steps[1:]):
        now, seen = states[lo:hi], emits[lo:hi]
        if before is None:
            now[:] = model.start
        else:
            np.matmul(before[:hi - lo], model.moves, out=now)
        now *= seen
        total = now @ ones
        scales[lo:hi] = total[:, 0]
        now /= total
        seen /= total
        before = now
    return states, scales, emits


def expected_counts(model: Model, classes: np.ndarray, first: np.ndarray) -> Model:
    """Baum-Welch counts of starts, moves and emissions for classes in step order."""
    states, _, ahead = forward(model, classes, first)
    after = np.ones_like(ahead)
    back, moved = model.moves.T.copy(), np.zeros(model.moves.shape)
    steps = first.tolist()
    for t in range(len(steps) - 3, -1, -1):
        lo, mid, hi = steps[t:t + 3]
        seen, end = ahead[mid:hi], lo + hi - mid
        seen *= after[mid:hi]
        np.matmul(seen, back, out=after[lo:end])
        moved += states[lo:end].T @ seen
    n_start = steps[1] if len(steps) > 1 else 0
    share = np.multiply(states, after, out=after)
    share /= np.matmul(share, np.ones_like(back), out=ahead)
    emitted = np.stack([np.bincount(classes, share[:, k], CLASSES)
                        for k in range(share.shape[1])], axis=1)
    return Model(share[:n_start].sum(axis=0, dtype=float), model.moves * moved, emitted)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word occurs: ``word, n``. Tasks add up their own texts first."""
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 25):
            words, counts = np.unique(sequences(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)],
                                             ["word", "n"])

    return map_batches(rows, run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, class_counts: np.ndarray, text_col: str = "text",
          states: int = STATES, rounds: int = 14, seed: int = 0) -> Model:
    """Fit the model with Baum-Welch.

    The states start as random variations of the overall class frequencies. Every text takes part
    in each of ``rounds``. A round returns one row per word class to the driver.
    """
    random = np.random.default_rng(seed)
    overall = class_counts + 0.5
    model = _normalized(Model(np.ones(states), np.ones((states, states)) + 9 * np.eye(states),
                              overall[:, None] * random.uniform(0.5, 1.5, (CLASSES, states))),
                        overall)
    laid_out = stored(_laid_out(docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))))
    for _ in range(rounds):
        model = _normalized(_summed(laid_out, model), overall)
    return model


def _laid_out(rows: DataFrame) -> DataFrame:
    """The word classes of many texts a row, in step order, so that no round reads text again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_length(batches, "text", 1 << 24):
            words, bounds = sequences(batch.column(0))
            place, first, _ = step_order(bounds)
            yield pa.RecordBatch.from_arrays(
                [pa.array([word_class(words)[place].astype("<u2").tobytes()], pa.binary()),
                 pa.array([first.astype("<i8").tobytes()], pa.binary())], ["classes", "first"])

    return map_batches(rows, run, "classes binary, first binary")


def _normalized(counts: Model, overall: np.ndarray) -> Model:
    """Probabilities from counts. Each state's classes are smoothed towards the overall ones."""
    prior = overall / overall.sum()
    emits = counts.emits + 500 * prior[:, None]
    start, moves = counts.start + 0.1, counts.moves + 0.1
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True),
                 emits / emits.sum(axis=0))


def _summed(laid_out: DataFrame, model: Model) -> Model:
    """Baum-Welch counts over all texts. Tasks hand on their sums in parts of ``PART`` classes;
    moves and starts travel as further classes."""
    states = len(model.start)
    size = CLASSES + states + 1
    parts = -(-size // PART)
    light = tuple(part.astype(np.float32) for part in (model.start, model.moves, model.emits))
    shared = laid_out.sparkSession.sparkContext.broadcast(light)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * PART, states))
        for batch in batches:
            for classes, first in zip(*batch.columns):
                found = expected_counts(
                    Model(*shared.value),
                    np.frombuffer(classes.as_buffer(), "<u2").astype(np.int64),
                    np.frombuffer(first.as_buffer(), "<i8"))
                total[:size] += np.vstack([found.emits, found.moves, found.start])
        yield _packed(dict(enumerate(total.reshape(parts, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), "<f8")
        yield _packed(sums)

    schema = "part int, counts binary"
    found = map_batches(map_batches(laid_out, run, schema).repartition("part"), add, schema)
    total = np.zeros((parts, PART * states))
    for part, counts in found.collect():
        total[part] = np.frombuffer(counts, "<f8")
    total = total.reshape(-1, states)
    return Model(total[size - 1], total[CLASSES:size - 1], total[:CLASSES])


def _packed(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()),
         pa.array([counts.astype("<f8").tobytes() for counts in sums.values()], pa.binary())],
        ["part", "counts"])


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                **training: int) -> DataFrame:
    """Score every text with models learned from the rows where ``learn`` is true.

    Returns ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score``. Tokens are
    words, with A-Z as a-z, and one end per text. ``base_score`` is the log10 probability of the
    tokens by their smoothed counts, with one more count for unseen words; ``score`` is the
    hidden Markov model's log10 probability of the text. A null text counts as empty. Words are
    told apart by 64-bit hashes. Without rows to learn from, all words are unseen.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(learn, F.lit(False))
                       .alias("learned"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = materialize(word_counts(docs.filter("learned")))
    word_class_of = F.shiftrightunsigned("word", 49).cast("int")
    classes = counts.groupBy(word_class_of.alias("class")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    per_class = np.zeros((2, CLASSES))
    per_class[:, classes["class"]] = classes[["n", "words"]].to_numpy().T
    tokens, vocabulary = int(per_class[0].sum()), int(per_class[1].sum())
    model = train(docs.filter("learned"), per_class[0], **training)

    level = frequent_level(counts)
    common = counts.filter(F.col("n") >= level).toPandas().sort_values("word")
    in_class = np.log10(per_class[0] + 0.5 * (per_class[1] + 1))
    shared = docs.sparkSession.sparkContext.broadcast(
        ((model.start, model.moves, model.emits), common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64), in_class))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, known, known_n, in_class = shared.value
        for batch in slices_by_length(batches, "text", 1 << 23):
            words, bounds = sequences(batch.column(2))
            classes = word_class(words)
            place, first, _ = step_order(bounds)
            _, scales, _ = forward(Model(*parts), classes[place], first)
            logs = np.empty(len(words))
            logs[place] = np.log10(scales)
            at = np.searchsorted(known, words.view(np.int64))
            at[at == len(known)] = 0
            hit = (known[at] == words.view(np.int64)) if len(known) else np.zeros(len(words), bool)
            count = np.zeros(len(words))
            count[hit] = np.log10(known_n[at[hit]] + 0.5)
            rare = np.concatenate(([0], np.cumsum(~hit)))[bounds]

            def summed(values: np.ndarray) -> pa.Array:
                return pa.array(np.add.reduceat(values, bounds[:-1]))

            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(bounds)),
                 summed(hit.astype(np.int64)), summed(count), summed(logs - in_class[classes]),
                 pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)),
                                          pa.array(words[~hit].view(np.int64)))],
                ["doc_id", "learned", "n_tokens", "n_common", "log_counts", "log_classes", "rare"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(map_batches(
        docs, run, f"doc_id {id_type}, learned boolean, n_tokens long, n_common long, "
                   "log_counts double, log_classes double, rare array<long>")
        .withColumn("row_no", F.monotonically_increasing_id()))
    rare = scored.select("row_no", F.explode("rare").alias("word")).groupBy("row_no", "word").count()
    rest = (rare.join(counts.filter(F.col("n") < level), "word", "left").groupBy("row_no").agg(
        F.sum(F.col("count") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("count")).otherwise(0)).alias("n_rare")))
    logs = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    size = float(np.log10(tokens + 0.5 * (vocabulary + 1)))
    return scored.drop("rare").join(rest, "row_no", "left").select(
        "doc_id", "learned", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * size).alias("base_score"),
        (logs + F.col("log_classes")).alias("score"))


def frequent_level(counts: DataFrame) -> int:
    """The lowest count that at most ``FREQUENT`` words reach, in steps of an eighth octave; 1 if
    there are no words."""
    step = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    level, words = (62 * 8 if sizes else 0), 0
    for row in sizes:
        words += row["count"]
        if words > FREQUENT:
            break
        level = row["step"]
    return int(np.ceil(2 ** (level / 8) - 1e-6))
