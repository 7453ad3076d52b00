"""Corpus operators on small tables made here, against brute force, round trips and planted cases."""

import os
import random
import re
import tracemalloc
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slaterank.llm import hilbert, language, main_text, mixing, packing, pseudonyms, quality, shingles, sketches, vectors

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCS = "doc_id long, text string, lang string, source string, n_chars int, size string, shard string, _copies int"


def sentence(rng, n=12):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


WORDS = [a + b for a in ("mo", "ri", "tal", "ves", "ko", "un") for b in ("na", "ster", "li", "dor", "em", "qua")]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: plain, copied, nearly copied, null, empty, blank, repeated and very long ones, and clashing columns."""
    rng = random.Random(3)
    texts = ["\n".join(" ".join(sentence(rng) for _ in range(4)) for _ in range(5)) for _ in range(40)]
    texts += texts[:4] + [texts[5] + " One more word.", texts[5] + " Two more words here.", None, "", " \n ", "one", "one two three", "!!!"]
    texts.append(" ".join(sentence(rng) for _ in range(9000)))
    rows = [(i, t, [None, "aa", "bb"][i % 3], [None, "s1", "s2"][min(i % 5, 2)], len(t or ""), "x", "y", 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


OPERATORS = {
    "sizes": mixing.mix_sources,
    "mix": mixing.mixed_documents,
    "shards": hilbert.shard_by_curve,
    "languages": language.identify,
    "pseudonyms": lambda docs: pseudonyms.hide_personal_data(docs, "key"),
    "quality": quality.score_quality,
    "duplicates": shingles.near_duplicates,
    "sketches": lambda docs: sketches.compare_versions(docs, "text", ("lang",)),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_no_rows_give_no_rows(corpus, name):
    assert OPERATORS[name](corpus.limit(0)).count() == 0


@pytest.mark.parametrize("name", sorted(set(OPERATORS) - {"mix"}))
def test_every_row_is_kept(corpus, name):
    assert OPERATORS[name](corpus).count() == corpus.count()


def brute_components(links, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("block", [shingles.BLOCK_SHINGLES, 60])
def test_shingle_duplicates_match_brute_force(corpus, monkeypatch, block):
    monkeypatch.setattr(shingles, "BLOCK_SHINGLES", block)
    rng = random.Random(4)
    words = [rng.choice(WORDS) + str(i) for i in range(60)]
    near = []
    for _ in range(30):  # one large group of near copies
        copy = list(words)
        copy[rng.randrange(60)] = "changed"
        near.append(" ".join(copy))
    docs = corpus.select("doc_id", "text").union(corpus.sparkSession.createDataFrame(list(enumerate(near, 1000)), "doc_id long, text string"))
    sets = {}
    for row in docs.collect():
        found = (row.text or "").lower().split()
        sets[row.doc_id] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = brute_components(pairs, sets)
    result = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.near_duplicates(docs).collect()}
    wrong = {i: (result[i], len(s), expected[i]) for i, s in sets.items() if result[i] != (len(s), expected[i])}
    assert not wrong


@pytest.mark.parametrize("block", [vectors.BLOCK_VECTORS, 10])
def test_vector_duplicates_match_brute_force(spark, monkeypatch, block):
    linked = vectors._linked

    def bounded(quantiser, min_cosine, key, rows):
        assert len(rows) <= 5 * block, "a group grows with its list"
        return linked(quantiser, min_cosine, key, rows)

    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vectors, "_linked", bounded)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    points = np.vstack([base, base[:1] + rng.normal(size=(40, 16)) * 0.15, base[3:5]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([p.tolist() for p in points] + odd)]
    result = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = np.argwhere(np.triu(units @ units.T >= 0.9, 1)).tolist()
    expected = brute_components(links, range(len(rows)))
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in result.items()} == {
        i: (degree[i], expected[i], expected[i] == i) for i in range(len(rows))
    }


def test_vectors_of_every_length_are_compared(spark):
    rows = [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [1e200, 1e199], [1.0, 0.0, 0.0], [1e-200, 0.0, 1e-201], [0.0, 1.0, 0.0], [5.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (0, 2), 3: (2, 0), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7)}


def test_fingerprints_recover_all_differences(corpus):
    shorter = F.expr("left(text, cast(length(text) / 2 as int))")
    rows = sketches.compare_versions(corpus.withColumns({"half": shorter, "same": F.col("text")}), "text", ("half", "same"))
    rows = rows.withColumns({"a": sketches.passages(F.col("text")), "b": sketches.passages(F.col("half"))}).collect()
    for r in rows:
        a, b = set(r.a), set(r.b)
        assert r.near_half == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0)
        assert r.near_same == 1.0 and r.fingerprint == r.fingerprint_same


def test_larger_tables_recover_what_smaller_ones_cannot():
    rng = np.random.default_rng(3)
    sizes = [0, 1, 4, 30, 300, 20_000]
    versions = []
    for n in sizes:
        common = rng.integers(0, 2**63, 50, dtype=np.uint64)
        versions.append([np.concatenate([common, rng.integers(0, 2**63, m, dtype=np.uint64)]) for m in (n, n // 2)])
    a, b = ((np.repeat(np.arange(len(sizes)), [len(v) for v in side]), np.concatenate(side)) for side in zip(*versions))
    found, width_of = {i: [] for i in range(len(sizes))}, {}
    for width, pair, digest in sketches.differences(a, b, len(sizes)):
        for i, d in zip(pair.tolist(), digest.tolist()):
            found[i].append(d)
            width_of[i] = width
    for i, (x, y) in enumerate(versions):
        assert sorted(found[i]) == sorted(set(x.tolist()) ^ set(y.tolist()))
    assert width_of[1] == sketches.WIDTH < width_of[3] < width_of[4] < width_of[5]


def test_half_kept_short_texts_are_nearer_than_others(spark):
    rng = random.Random(5)
    texts = [sentence(rng, n) for n in range(14, 40)]
    halves = [text[: len(text) // 2] + other[: len(text) // 2] for text, other in zip(texts, texts[1:])]
    rows = spark.createDataFrame(list(zip(texts, halves, texts[1:])), "text string, edited string, next string")
    assert all(r.near_edited > r.near_next for r in sketches.compare_versions(rows, "text", ("edited", "next")).collect())


def test_hilbert_curve_visits_neighbours(spark):
    levels = [F.shiftright("id", 3 * d).bitwiseAND(7).cast("int") for d in range(3)]
    cells = spark.range(512).select(*[x.alias(f"x{d}") for d, x in enumerate(levels)], hilbert.hilbert_index(levels, 3).alias("at"))
    cells = cells.toPandas().sort_values("at")
    assert cells["at"].tolist() == list(range(512))
    assert (cells[["x0", "x1", "x2"]].diff().abs().sum(axis=1)[1:] == 1).all()


def test_shards_have_equal_bytes_and_gapless_slots(corpus):
    shards = hilbert.shard_by_curve(corpus.where("doc_id < 40"), shards=4).toPandas()
    sizes = shards.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * shards["size"].max()
    assert all(sorted(s) == list(range(len(s))) for _, s in shards.groupby("shard")["slot"])


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # All values are made up for this test.
    values = ["4918187128635271", "4918 1871 2863 5271", "123-45-6789", "+1 (578) 555-0137", "10.20.30.40", "2020-02-29", "29.02.2020"]
    kept = ["4918187128635272", "2021-02-30", "Version 2.0", "", None]
    texts = [f"a {v} b {v}" for v in values] + kept
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = [r.text for r in pseudonyms.hide_personal_data(rows, "key").orderBy("doc_id").collect()]
    assert new[len(values) :] == kept
    for value, text in zip(values, new):
        first, second = text[2:].split(" b ")
        assert first == second != value
        assert re.sub(r"\d+", "9", first) == re.sub(r"\d+", "9", value)
    assert new[0][2:18] == new[1][2:21].replace(" ", "")


def test_numbers_end_before_the_next_one(spark):
    # All values are made up for this test.
    card, spaced, phone, address = "4918187128635271", "4918 1871 2863 5271", "+1 (826) 555-0181", "190.137.223.204"
    alone = [card, spaced, phone, address, "97.51.17.173", "12.03.2021", "+44 20 7946 0958", "+44 20-7946 0958", "+1 826 555 0181", "123-45-6789"]
    pairs = [(phone, address), (spaced, "97.51.17.173"), (card, "97.51.17.173"), (spaced, "12.03.2021"), ("+44 20 7946 0958", address)]
    pairs += [("+1 826 555 0181", address), (card, card), (spaced, spaced), (phone, spaced), ("+44 20 7946 0958", spaced), (card, "123-45-6789")]
    plain = [f"{v} {rest}" for v in (card, spaced) for rest in ("12/25", "123", "7", "2025")]
    led = [f"{before} {v}" for v in (card, spaced) for before in ("12/25", "2024", "7", "5270")]
    texts = alone + [f"{a} {b}" for a, b in pairs] + plain + led + ["+44 20-7946 0958", phone + " 12 rooms"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {texts[r.id]: r.text for r in pseudonyms.hide_personal_data(rows, "key").collect()}
    assert all(found[v] != v for v in alone)
    assert {(a, b): found[f"{a} {b}"] for a, b in pairs} == {(a, b): f"{found[a]} {found[b]}" for a, b in pairs}
    for text in plain + led + [phone + " 12 rooms"]:
        value = next(v for v in (card, spaced, phone) if v in text)
        assert found[text] == text.replace(value, found[value])


def test_dates_are_permuted_one_to_one(spark):
    day = F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd")
    dates = spark.range(73049).select(day.alias("text"))
    assert pseudonyms.hide_personal_data(dates, "key").distinct().count() == 73049


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "ab"[i % 10 == 0]) for i in range(2000)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    for _, source in mix.groupby("source"):
        assert (source["size"] * source["copies"]).sum() == pytest.approx(source["target"].iloc[0], rel=0.02)
    assert mix["copies"].max() <= 3


def test_best_fit_plan_is_gapless_and_as_tight_as_piece_by_piece():
    rng = random.Random(1)
    counts = {rng.randrange(1, 1025): rng.randrange(1, 90) for _ in range(200)}
    places = {}
    for length, first, last, sequence, each, offset in packing.plan_best_fit(counts):
        for n in range(last - first + 1):
            places.setdefault(sequence + n // each, []).append((offset + n % each * length, length))
    assert sum(map(len, places.values())) == sum(counts.values())
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    rooms = []
    for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else 1024) - length)
    assert len(places) == len(rooms)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_pieces_hold_the_tokenizers_ids(corpus):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    spaced = corpus.sparkSession.createDataFrame([(900, "a  b \n c\t d   e's  "), (901, " x")], "doc_id long, text string")
    docs = corpus.select("doc_id", "text").union(spaced)
    ids = {r.doc_id: own.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    pieces = packing.pack_documents(docs, os.path.join(TOKENIZERS, packing.RANKS_FILE)).collect()
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], dtype="<u4")
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))


def test_held_out_languages_are_told(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    told = language.identify(docs).where(language.held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    assert told.select(F.avg((F.col("_language.lang") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_quality_agrees_with_labels_it_never_saw(spark, medium):
    docs, labels = (spark.read.parquet(os.path.join(medium, f"{t}.parquet")) for t in ("documents", "labels"))
    scored = quality.score_quality(docs).join(labels, "doc_id").toPandas()
    assert (scored.loc[scored["quality"] == 1, "_quality"] >= quality.MIN_SCORE).mean() > 0.95
    assert (scored.loc[scored["quality"] == 0, "_quality"] >= quality.MIN_SCORE).mean() < 0.5


def test_main_text_drops_template_and_marked_boilerplate():
    page = (
        "<html><head><title>t</title></head><body><header>Site</header><nav><a>Home</a></nav><div class=box>Read our terms</div>"
        "<article><h1>Head {0}</h1><p>One&nbsp;&amp; <b>two</b>\n {0}<br>x<p>Three {0}</article><div id=comments>Nice!</div><footer>f</footer>"
    )
    plain = page.replace("article", "section")
    for html in (page, plain):
        pages = pd.DataFrame({"page_id": range(8), "url": "u", "html": [html.format(i) for i in range(6)] + [None, ""]})
        texts = main_text.extract(pages)["text"].tolist()
        assert texts == [f"Head {i}\nOne & two {i} x\nThree {i}" for i in range(6)] + ["", ""]


def test_copies_of_a_long_article_are_no_template():
    page = "<body><div>Read our terms</div><article>{}</article><script>page({})</script><!-- {} --></body>"
    long = [f"Paragraph {n}" for n in range(9)]
    edited = [[f"Edition {i}", *long[1:]] for i in range(5)]
    bodies = [long] * 6 + edited + [[f"Short {i}"] for i in range(8)]
    html = [page.format("".join(f"<p>{p}</p>" for p in body), i, i) for i, body in enumerate(bodies)]
    for tag in ("article", "section"):
        pages = pd.DataFrame({"page_id": range(len(html)), "url": "u", "html": [h.replace("article", tag) for h in html]})
        assert main_text.extract(pages)["text"].tolist() == ["\n".join(body) for body in bodies]


def test_links_of_a_long_list_come_in_slices(monkeypatch):
    monkeypatch.setattr(shingles, "LONG_LIST", 10)
    rows = pd.DataFrame({"key": 1, "a": range(95), "size": 9, "bits": [bytes(8)] * 95})
    links = list(shingles._kept_together(iter([rows[:50], rows[50:]])))
    assert max(map(len, links)) <= 10
    assert pd.concat(links).sort_values("b").to_numpy().tolist() == [[0, i] for i in range(1, 95)]


def test_shingles_that_differ_in_their_upper_bits_are_different(monkeypatch):
    low = np.arange(100, dtype=np.uint64)
    monkeypatch.setattr(shingles, "shingle_sets", lambda texts: iter([low, low + np.uint64(1 << 40)]))
    rows = pd.DataFrame({"group": 1, "set_id": [1, 2], "text": ["a", "b"]})
    assert sum(map(len, shingles._linked(shingles._with_shingles(iter([rows]))))) == 0


def test_fit_needs_no_matrix_of_all_points_and_centres():
    points = np.random.default_rng(7).normal(size=(40000, 8)).astype(np.float32)
    tracemalloc.start()
    vectors.Quantiser(points, 1000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < points.itemsize * len(points) * 1000 / 2
