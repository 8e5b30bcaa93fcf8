"""Trained operators: language, quality and the hidden Markov model, on small made-up corpora."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.llm import batches, hmm, language, quality

ENGLISH = "the and of that with this from have were which their would there".split()
GERMAN = "der und die nicht eine werden sich auch nach über durch können".split()


def corpus(spark, n=60):
    draw = random.Random(3)
    made = [(i, " ".join(draw.choices((ENGLISH, GERMAN)[i % 2], k=40)), ("en", "de")[i % 2])
            for i in range(n)]
    odd = [(n, None, "en"), (n + 1, "", None), (n + 2, "12 34 !", "de"), (n + 3, made[0][1], None)]
    return spark.createDataFrame(made + odd, "doc_id long, text string, lang string")


def test_word_hashes_depend_on_the_word_only():
    texts = ["one Two one", "", "two", "x" * 900_000 + " one", "é one\ttwo\x0bthree "]
    words, bounds, starts = batches.word_hashes(pa.array(texts))
    split = [t.encode().lower().split() for t in texts]
    assert np.diff(bounds).tolist() == [len(w) for w in split]
    names = dict(zip(words.tolist(), sum(split, [])))
    assert [names[w] for w in words.tolist()] == sum(split, []) and len(names) == len(
        set(sum(split, [])))
    again, _, _ = batches.word_hashes(pa.array(["y " + "x" * 900_000]))
    assert again[1] == words[4]


def test_languages_of_unseen_texts(spark):
    docs = corpus(spark)
    model = language.train_languages(docs.filter("doc_id < 40"))
    found = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert all(found[i].lang_pred == ("en", "de")[i % 2] for i in range(60))
    assert [found[60 + i].lang_pred for i in range(4)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_without_anything_to_learn_from(spark):
    docs = corpus(spark)
    model = language.train_languages(docs.limit(0))
    assert {r.lang_pred for r in language.predict_languages(docs, model).collect()} == {"und"}


def test_quality_keeps_good_texts_and_rejects_junk(spark):
    # Junk made up for this test: symbols after every word, and one word over and over.
    draw = random.Random(5)
    good = [(i, " ".join(draw.choices(ENGLISH, k=50))) for i in range(80)]
    junk = [(100 + i, " ".join(w + "%%%" for w in draw.choices(ENGLISH, k=50))) for i in range(10)]
    junk += [(120 + i, " ".join([draw.choice(ENGLISH)] * 60)) for i in range(5)]
    docs = spark.createDataFrame(good + junk + [(200, None)], "doc_id long, text string")
    ratio = quality.fit_ratio(docs, docs.filter("doc_id < 40").select("doc_id"))
    out = quality.sampled(docs, ratio).filter("kept")
    assert {r.doc_id for r in out.collect()} == {i for i, _ in good} | {200}


def test_copies_of_a_clean_text_do_not_make_it_look_bad(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices((ENGLISH, GERMAN)[i % 4 == 0], k=50)) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts + [texts[60]] * 40)), "doc_id long, text string")
    ratio = quality.fit_ratio(docs, docs.filter("doc_id < 40").select("doc_id"))
    kept = {r.doc_id for r in quality.sampled(docs, ratio).filter("kept").collect()}
    assert kept == set(range(120))


def test_nth_highest_is_exact(spark):
    values = [random.Random(7).randrange(-2 ** 34, 2 ** 34) for _ in range(300)] + [5, 5, 5]
    keys = spark.createDataFrame([(v,) for v in values], "key long")
    ranked = sorted(values, reverse=True)
    assert [quality.nth_highest(keys, "key", n) for n in (1, 2, 150, 303)] == [
        ranked[n - 1] for n in (1, 2, 150, 303)]
    assert quality.nth_highest(keys, "key", 0) is None


def test_forward_recursion_matches_a_sum_over_all_paths():
    draw = np.random.default_rng(1)
    start, moves = draw.dirichlet([1, 1]), draw.dirichlet([1, 1], 2)
    emits = draw.dirichlet(np.ones(hmm.CLASSES), 2).T
    sequences = [[5, 9, 5], [7], [1, 2, 3, 4]]
    bounds = np.cumsum([0] + [len(s) for s in sequences])
    place, first, _ = hmm.step_order(bounds)
    _, scales, _ = hmm.forward(hmm.Model(start, moves, emits), np.concatenate(sequences)[place],
                               first)
    logs = np.empty(len(scales))
    logs[place] = np.log(scales)
    for s, total in zip(sequences, np.add.reduceat(logs, bounds[:-1])):
        now = start * emits[s[0]]
        for c in s[1:]:
            now = (now @ moves) * emits[c]
        assert math.isclose(total, math.log(now.sum()), rel_tol=1e-9)


def test_scores_follow_counts_and_beat_them_on_unseen_texts(spark):
    docs = corpus(spark, 200)
    found = hmm.score_texts(docs, F.col("doc_id") % 5 != 1, rounds=17).collect()
    texts = {r.doc_id: (r.text or "").lower().split() + [None] for r in docs.collect()}
    counts = Counter(w for i, t in texts.items() if i % 5 != 1 for w in t)
    size = counts.total() + 0.5 * (len(counts) + 1)
    for r in found:
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / size) for w in own),
                            rel_tol=1e-9)
    unseen = [r for r in found if not r.learned]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_scores_without_anything_to_learn_from(spark):
    docs = corpus(spark, 20)
    assert hmm.score_texts(docs.limit(0), F.lit(True), rounds=2).count() == 0
    for learn in (F.lit(False), F.lit(None).cast("boolean")):
        found = hmm.score_texts(docs, learn, rounds=2).collect()
        assert len(found) == 24 and {(r.n_known, r.train_tokens, r.base_score) for r in found} == {
            (0, 0, 0.0)}


def test_long_texts_share_slices():
    texts = ["short"] * 50 + ["long " * 20, "also long " * 20] * 3 + ["x", "long " * 90]
    table = pa.table({"text": texts, "n": range(len(texts))})
    got = list(batches.slices_by_length(iter(table.to_batches(max_chunksize=10)), "text", 700, 99))
    rows = [row for batch in got for row in batch.to_pylist()]
    assert sorted(row["n"] for row in rows) == list(range(len(texts)))
    assert all(texts[row["n"]] == row["text"] for row in rows)
    assert all(len({len(t) > 99 for t in b.column(0).to_pylist()}) == 1 for b in got)
    assert max(b.num_rows for b in got if len(b.column(0)[0].as_py()) > 99) > 1


def test_every_round_of_training_reads_all_texts(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choices(ENGLISH + GERMAN, k=6)) for _ in range(4000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words, bounds = hmm.sequences(pa.array(texts))
    place, first, _ = hmm.step_order(bounds)
    classes = hmm.word_class(words)
    counts = np.bincount(classes, minlength=hmm.CLASSES)
    want = hmm.train(docs, counts, rounds=0)
    for _ in range(3):
        want = hmm._normalized(hmm.expected_counts(want, classes[place], first), counts + 0.5)
    found = hmm.train(docs, counts, rounds=3)
    assert np.allclose(found.moves, want.moves, rtol=1e-3)
    assert np.allclose(found.emits, want.emits, rtol=1e-3)


def test_a_training_step_copies_its_probabilities_little():
    draw = np.random.default_rng(5)
    bounds = np.arange(0, 400_001, 500)
    classes = draw.integers(0, hmm.CLASSES, bounds[-1])
    _, first, _ = hmm.step_order(bounds)
    model = hmm.Model(*(part.astype(np.float32) for part in (
        np.full(8, 1 / 8), draw.dirichlet(np.ones(8), 8), draw.dirichlet(np.ones(hmm.CLASSES), 8).T)))
    tracemalloc.start()
    found = hmm.expected_counts(model, classes, first)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert abs(found.emits.sum() / bounds[-1] - 1) < 1e-4
    # Forward and backward probabilities, emissions, and little else.
    assert most < 3.6 * classes.size * 8 * 4 + found.emits.nbytes * 2
