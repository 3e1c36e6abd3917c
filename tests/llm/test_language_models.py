"""The byte-context model, the word counts and the toxicity models."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from geodensity.llm.lookups import with_scores
from geodensity.llm.ppm import context_model, with_code_length
from geodensity.llm.toxicity import learn, score_toxicity
from geodensity.llm.unigrams import with_word_likelihood

from .corpora import ODD_TEXTS, documents, random_texts


def brute_ppm(training, text, order):
    """One symbol after the other, with sets for what is excluded."""
    follow = {}
    end = [255]

    def symbols(t):
        return [b + 32 if 65 <= b <= 90 else b for b in (t or "").encode()] + end

    for t in training:
        history = end * order
        for s in symbols(t):
            for k in range(order + 1):
                follow.setdefault(tuple(history[len(history) - k :]), Counter())[s] += 1
            history = (history + [s])[-order:] if order else []
    total, history = 0.0, end * order
    for s in symbols(text):
        excluded = set()
        for k in range(order, -1, -1):
            known = follow.get(tuple(history[len(history) - k :]), Counter())
            left = {x: n for x, n in known.items() if x not in excluded}
            mass = sum(left.values()) + len(left)
            if s in left:
                total += math.log10(left[s] / mass)
                break
            if left:
                total += math.log10(len(left) / mass)
            excluded |= set(known)
        else:
            total -= math.log10(256 - len(excluded))
        history = (history + [s])[-order:] if order else []
    return total


def test_code_length_same_as_symbol_by_symbol(spark):
    training, texts = random_texts(30, longest=30) + ODD_TEXTS[:5], random_texts(10, seed=8) + ODD_TEXTS[:5] + ["Ünknown ÿ 漢"]
    docs = documents(spark, training + texts)
    got = {r["doc_id"]: r["score"] for r in with_code_length(docs, F.col("doc_id") < len(training), order=3).collect()}
    want = [brute_ppm(training, t, 3) for t in training + texts]
    np.testing.assert_allclose([got[i] for i in range(len(want))], want, rtol=1e-9)


def test_many_branches_and_blocks_give_the_same_scores(spark):
    """Contexts keep their length however the trie and the texts are divided."""
    texts = random_texts(40, seed=5) + ODD_TEXTS
    docs = documents(spark, texts)
    model = context_model(docs, order=5, branch_grams=50)
    got = {r["doc_id"]: r["score"] for r in with_scores(docs, [model], block_bytes=500).collect()}
    np.testing.assert_allclose([got[i] for i in range(8)], [brute_ppm(texts, t, 5) for t in texts[:8]], rtol=1e-9)


def test_code_length_without_training_or_rows(spark):
    """Repeated rows, null ids and a column with the name of the result."""
    rows = spark.createDataFrame([(None, "abc", "x"), (None, "abc", "x"), (1, None, "y")], "doc_id int, text string, score string")
    got = sorted(r["score"] for r in with_code_length(rows, F.lit(False)).collect())
    np.testing.assert_allclose(got, [-4 * math.log10(256)] * 2 + [-math.log10(256)])
    assert with_code_length(rows.limit(0)).count() == 0


def test_word_likelihood_same_as_plain_counts(spark):
    texts, training = random_texts(60) + ODD_TEXTS, random_texts(40, seed=3) + ["Solo"]

    def tokens(t):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]

    count = Counter(x for t in training for x in tokens(t))
    n, kinds = sum(count.values()), len(count)
    rows = with_word_likelihood(documents(spark, texts), documents(spark, training), block_bytes=3000).collect()
    got = {r["doc_id"]: r for r in rows}
    for i, text in enumerate(texts):
        want = sum(math.log10((count[x] + 1) / (n + kinds + 1)) for x in tokens(text))
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(tokens(text)), sum(count[x] > 0 for x in tokens(text)), n)
        assert math.isclose(got[i]["base_score"], want, rel_tol=1e-9)


def test_toxicity_on_texts_held_out(spark):
    """Made-up insults: a few of them among many harmless words."""
    rng, insults = random.Random(4), [f"grobi{x}" for x in "abcdefgh"]
    words = [f"word{i}" for i in range(400)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(30, 200))
        for k in range(len(text) // 25 if i % 4 == 0 else 0):
            text[rng.randrange(len(text))] = rng.choice(insults)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    rows += [(600, None, 1), (601, "", 0), (602, "no label", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    models = learn(docs, docs.filter("doc_id % 3 > 0").select("doc_id", "toxic"))
    got = {r["row"]["doc_id"]: r["score"] for r in score_toxicity(docs, models).collect()}
    held = [(got[i] >= 0.7, bool(label)) for i, _, label in rows[:600] if i % 3 == 0]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert len(got) == 603 and got[600] == got[601] and all(0 <= s <= 1 for s in got.values())
    nothing = learn(docs, docs.filter("doc_id < 0"))
    assert score_toxicity(docs, nothing).count() == 603
