"""Filter audits, language-model scores and whitened vectors against brute force, on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest

from ridelake.llm import filter_audit, language_model, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(draw):
    words = ["alpha", "beta", "GAMMA", "délta", "#tag", "e", "50%"]
    texts = [" ".join(f"{draw.choice(words)}{draw.randrange(draw.choice([1, 4, 400])) or ''}" for _ in range(draw.choice([3, 99, 100, 140]))) for _ in range(60)]
    return [None, "", " \n", "A" * 5000, *texts, *draw.choices(texts, k=40)]


def failures(rows):
    """The filters that each row fails, by their definitions."""
    for doc, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        yield {f for f, fails in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search("[#$%&*|]", text)),
            any((t or "") == text and d is not None and (doc is None or d < doc) for d, t, _ in rows))) if fails}


def test_audit_matches_running_every_order(spark):
    draw = random.Random(1)
    rows = [(i, text, draw.choice(["en", "de", None, ""])) for i, text in enumerate(made_up_texts(draw))]
    rows += [(None, rows[9][1], "en"), (None, "no such text", "en"), rows[20], (rows[21][0], rows[22][1], "de")]
    draw.shuffle(rows)
    labels = [(i, draw.randint(0, 1), draw.choice([0, 1, None])) for i in range(0, 90, 2)] + [(2, 0, 0), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, lang string, part string, n int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r[3:] for r in filter_audit.audit_filters(filter_audit.text_failures(docs, marks), "ABCDE").collect()}
    known = [{d for d, *x in labels if d is not None and x[i] == 1} for i in (0, 1)]
    parts, wanted = collections.defaultdict(list), {}
    for (doc, _, lang), failed in zip(rows, failures(rows)):
        parts[lang or ""].append((failed, doc in known[0], doc in known[1]))
    for part, texts in parts.items():
        shapley = collections.Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = texts
            for step, f in enumerate(order, 1):
                gone, left = [t for t in left if f in t[0]], [t for t in left if f not in t[0]]
                shapley[f] += len(gone)
                wanted[part, order, step] = [f, len(left), len(gone), sum(f in t[0] for t in texts) - len(gone), sum(t[0] == {f} for t in texts),
                                             sum(t[1] for t in gone), sum(t[2] for t in gone)]
        for (p, _, _), row in wanted.items():
            if p == part:
                row.append(shapley[row[0]])
    assert found == {k: tuple(row[1:]) for k, row in wanted.items()}
    assert filter_audit.audit_filters(filter_audit.text_failures(docs.limit(0), marks), "ABCDE").count() == 0


def test_orders_take_every_edge_as_often_as_counted():
    taken = collections.Counter()
    for order in itertools.permutations(range(4)):
        taken.update((sum(1 << f for f in order[:i]), order[i]) for i in range(4))
    assert filter_audit.orders_through(4) == taken


@pytest.mark.parametrize("volume_bytes, part_text", [(1 << 26, 1 << 24), (4000, 900)])
def test_scores_match_exact_counts(spark, monkeypatch, volume_bytes, part_text):
    monkeypatch.setattr(language_model, "VOLUME_BYTES", volume_bytes)
    monkeypatch.setattr(language_model, "PART_TEXT", part_text)
    draw = random.Random(2)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(400)]
    sentence = lambda: " ".join(draw.choices(words, k=draw.randint(1, 9)))
    stock = [sentence() for _ in range(30)]
    texts = [None, "", " \n\t", "x" * 9000, "Élan élan É", *(" ".join(draw.choice([draw.choice(stock), sentence()]) for _ in range(draw.randint(1, 12))) for _ in range(300))]
    rows = [(i, t.upper() if t and i % 9 == 0 else t) for i, t in enumerate(texts)] + [(None, "w1 w2"), (7, texts[7]), (8, "other words")]
    docs = spark.createDataFrame([(*r, 1, 2.0) for r in rows], "doc_id long, text string, row int, score double")
    learned = [(d, t) for d, t in rows if zlib.crc32(str(d).encode()) % 4]
    held_out = "doc_id is null or crc32(cast(doc_id as string)) % 4 = 0"
    learned = [(d, t) for d, t in learned if d is not None]
    model = language_model.learn_language_model(docs.where(f"not ({held_out})"))
    assert len(model.volumes) > 1 or volume_bytes > 4000

    tokens = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]
    seen = collections.Counter(tuple(t[max(0, i - n):i + 1]) for _, text in learned for t in [tokens(text)] for i in range(len(t)) for n in range(3) if n <= i)
    total, types = sum(c for g, c in seen.items() if len(g) == 1), sum(len(g) == 1 for g in seen)
    wanted = []
    for doc, text in rows:
        all_, base, score = tokens(text), 0.0, 0.0
        for i in range(len(all_)):
            p = (seen[all_[i],] + 0.1) / (total + 0.1 * (types + 1))
            base += math.log10(p)
            for n, strength in enumerate(language_model.STRENGTHS, 1):
                if n <= i:
                    p = (seen[tuple(all_[i - n:i + 1])] + strength * p) / (seen[tuple(all_[i - n:i])] + strength)
            score += math.log10(p)
        wanted.append((doc is None, doc or 0, len(all_), sum((t,) in seen for t in all_), base, score))
    found = sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, r.base_score, r.score) for r in language_model.score_texts(docs, model).collect())
    for one, other in zip(found, sorted(wanted), strict=True):
        assert one[:4] == other[:4] and one[4] == pytest.approx(other[4])
        assert abs(one[5] - other[5]) < 0.1 * other[2] + 1  # counts are quantised, and an unseen n-gram may pass for seen
    assert abs(sum(r[5] for r in found) - sum(r[5] for r in wanted)) < 0.02 * sum(r[2] for r in wanted)


def test_a_model_of_nothing_scores_every_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = language_model.learn_language_model(docs.limit(0))
    rows = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    assert rows[1].n_tokens == 3 and rows[2].n_tokens == 1 and rows[1].n_known == 0 and rows[1].base_score == 0
    assert language_model.score_texts(docs.limit(0), model).count() == 0


def test_rare_ngrams_can_stay_out(spark):
    docs = spark.createDataFrame([(i, "one two three") for i in range(8)] + [(9, "four five six")], "doc_id long, text string")
    known = spark.createDataFrame([(1, "four five six")], "doc_id long, text string")
    every, frequent = (language_model.score_texts(known, language_model.learn_language_model(docs, n)).first() for n in (1, 2))
    assert every.base_score == frequent.base_score and every.score > frequent.score + 0.5


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_matches_a_dense_solution(spark, by_copies):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(200, 6)) @ draw.normal(size=(6, 6)) / 3).astype(np.float32).astype(float).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000 + i, vectors[5]) for i in range(90)] + [(None, vectors[7]), (3, vectors[8]), (2000, vectors[9][:4])]
    odd = [(3000, None), (3001, []), (3002, [1.0, None]), (3003, [float("nan")] * 6), (3004, [float("-inf")] * 6)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, embedding array<float>, values string, weight int")
    found = whitening.whiten(table, by_copies=by_copies).collect()
    x = np.array([np.floor(256 * np.array(v + [0.0] * (6 - len(v)))).astype(int) for _, v in rows])
    fit = x if by_copies else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    deviations = ((n * x - total) ** 2).sum(axis=1)
    assert len(found) == 4 * len(rows) and {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    for component in range(1, 5):
        own = sorted(((r.vec_id is None, r.vec_id or 0, int(r.deviation)), r.whitened) for r in found if r.component == component)
        wanted = (x - total / n) @ axes[:, -component] / values[-component] ** 0.5
        wanted = sorted(((i is None, i or 0, int(d)), w) for (i, _), d, w in zip(rows, deviations, wanted))
        assert [k for k, _ in own] == [k for k, _ in wanted]
        sign = np.sign(np.dot([w for _, w in own], [w for _, w in wanted]))
        assert np.allclose([w for _, w in own], [sign * w for _, w in wanted])
        assert next(r.explained for r in found if r.component == component) == pytest.approx(values[-component] / values.sum())


def test_whitening_without_variance_or_with_large_values(spark):
    same = spark.createDataFrame([(i, [0.5, -2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {(r.component, r.n, int(r.deviation), r.whitened, r.explained) for r in whitening.whiten(same).collect()} == {(1, 1, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)}
    assert whitening.whiten(same.limit(0)).count() == 0
    large = spark.createDataFrame([(i, [i * 2.0**40, 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert sorted({int(r.deviation) for r in whitening.whiten(large).collect()}) == [(2 * 2**48) ** 2, (6 * 2**48) ** 2]
