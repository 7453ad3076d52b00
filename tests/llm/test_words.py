"""Phrases, spellings and text probabilities against brute force, on small texts made here."""

import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from slaterank.llm import blocks, phrases, restaurants, spelling

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD_TEXTS = [None, "", " \t\n", "...", "É Ünder 12,5 \x0b x\x00y", "a" * 3000, "the same the same the same", "the same the same the same"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of few words, so that phrases repeat, in several languages and partitions, with clashing columns."""
    rng = random.Random(5)
    words = ["The", "quick", "lazy", "fox", "dog", "runs", "stream", "streem", "streams", "Strasse", "straße", "grün"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", ",", ".\n"]) for _ in range(rng.randrange(60))) for _ in range(240)]
    rows = [(i, t, [None, "aa", "bb", "und"][i % 4], 7, "x") for i, t in enumerate(texts + ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n int, phrase string").repartition(3).cache()


def brute_collocations(rows, min_count, top):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        best = []
        for p, a in frequent.items():
            longer = [n for q, n in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if 100 * max(longer, default=0) < 80 * a:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("part_bytes", [blocks.PART_BYTES, 500])
def test_collocations_match_brute_force(docs, monkeypatch, part_bytes):
    monkeypatch.setattr(blocks, "PART_BYTES", part_bytes)
    found = phrases.collocations(docs, min_count=4, top=25)
    want = brute_collocations([(r.text, r.lang) for r in docs.collect()], 4, 25)
    assert len(want) > 60
    assert sorted(map(tuple, found.collect())) == want


def test_spellings_match_brute_force(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randrange(5, 9))) for _ in range(700)]
    rows = [(w, None) for w in words for _ in range(rng.choice([1, 5, 6, 30, 30, 200]))]
    found = spelling.group_spellings(spark.createDataFrame([*rows, (None, 1), ("", 2)], "word string, n int"))
    n = {w: c for w, c in Counter(w for w, _ in rows).items() if len(w) >= 6 and c >= 5}

    def is_near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    near = {a: [b for b in n if is_near(a, b)] for a in n}
    best = {a: min(bs, key=lambda b: (-n[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if n[b] >= 5 * n[a]}

    def root(word):
        return root(form[word]) if word in form else word

    assert any(form[a] in form for a in form)
    want = {(a, form.get(a), root(a), n[a], len(near[a]), n.get(form.get(a))) for a in n}
    assert set(map(tuple, found.collect())) == want


def test_letter_runs_are_whole_and_lower_only_plain_letters(spark):
    texts = [(1, "Grüße ÄPFELMUS abcdef1ghijkl KelvinKelvin"), (2, None), (3, "")]
    found = spelling.letter_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.run for r in found.collect()} == {"Äpfelmus", "abcdef", "ghijkl", "kelvin"}


def test_probabilities_of_all_texts_sum_to_one(spark):
    learnt = ["a", "a b", "b", "", "a", "a b", "b a", None, "a b a"] * 5
    # "?" stands for every word that was never seen.
    asked = [" ".join(text) for size in range(8) for text in product("ab?", repeat=size)]
    rows = [(i, t, i < len(learnt)) for i, t in enumerate(learnt + asked)]
    scores = restaurants.score_texts(spark.createDataFrame(rows, "doc_id long, text string, known boolean"), F.col("known"))
    found = scores.where(F.col("doc_id") >= len(learnt)).toPandas()
    total = (10 ** found["score"]).sum()
    assert 0.99 < total < 1 + 1e-9
    by_text = dict(zip([asked[i - len(learnt)] for i in found["doc_id"]], found["score"]))
    assert by_text["a b"] > by_text["b b"] > by_text["? ?"]


def test_scores_count_exactly_and_beat_single_words(docs):
    learn = F.col("doc_id") % 5 != 0
    found = {r.doc_id: r for r in restaurants.score_texts(docs, learn).collect()}
    words = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(UPPER)), "\n"] for r in docs.collect()}
    counts = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    assert set(found) == set(words)
    for i, ws in words.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert found[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws))
    assert found[max(found)].score == found[max(found) - 1].score


@pytest.mark.parametrize("few", [restaurants.FEW, 1])
def test_seats_follow_their_conditional_distribution(monkeypatch, few):
    monkeypatch.setattr(restaurants, "FEW", few)
    monkeypatch.setattr(restaurants, "PROPOSALS", 10)
    customers, weight, discount = 6, 0.7, 0.5
    ways = {(1,): 1.0}
    for _ in range(customers - 1):
        after = Counter()
        for tables, p in ways.items():
            after[tables + (1,)] += p * weight
            for i, n in enumerate(tables):
                after[tables[:i] + (n + 1,) + tables[i + 1 :]] += p * (n - discount)
        ways = after
    mean = sum(len(t) * p for t, p in ways.items()) / sum(ways.values())
    keys = np.arange(200_000, dtype=np.uint64)
    seats = restaurants.seat(keys, np.full(len(keys), customers), np.full(len(keys), weight), discount, 3)
    assert seats.mean() == pytest.approx(mean, rel=0.01)


def test_no_rows_give_no_rows(docs):
    none = docs.limit(0)
    assert phrases.collocations(none).count() == 0
    assert restaurants.score_texts(none, F.lit(True)).count() == 0
    assert spelling.group_spellings(none.select(F.col("text").alias("word"))).count() == 0
