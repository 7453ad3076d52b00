"""Main texts of difficult pages, and keys that no code holds. All pages are made here."""

import time

import pandas as pd
import pytest

from slaterank.llm import main_text, pseudonyms


def texts_of(html):
    return main_text.extract(pd.DataFrame({"page_id": range(len(html)), "url": "u", "html": html}))["text"].tolist()


@pytest.mark.parametrize(
    "article",
    [
        "<h2 id='related-work'>Kept</h2><p class='notice-period'>Both</p>",
        "<h2 id='share-of-voters'>Kept</h2><p id='footer'>Both</p>",
        "<header><h2>Kept</h2></header><div class='banner-year'>Both</div><div class='share-box'>Tell friends</div><p class='ad'>Buy</p>",
    ],
)
@pytest.mark.parametrize("around", ["content has-sidebar", "two-columns no-sidebar", "modal", ""])
def test_names_that_only_contain_a_boilerplate_word_are_kept(article, around):
    page = f"<body><nav>Home</nav><div class='{around}'><article>{article}</article></div><div class='cookie-notice'>Accept</div></body>"
    assert texts_of([page]) == ["Kept\nBoth"]


def test_headings_that_all_articles_share_are_kept():
    assert texts_of([f"<div>Menu</div><article><h2>Introduction</h2><p>Text {i}</p></article>" for i in range(9)]) == [
        f"Introduction\nText {i}" for i in range(9)
    ]


def test_template_decides_without_any_mark():
    pages = [f"<div>Our shop</div><section><p>Text {i}</p></section><div>Call us</div>" for i in range(9)]
    assert texts_of(pages) == [f"Text {i}" for i in range(9)]
    assert texts_of(pages[:2]) == [f"Our shop\nText {i}\nCall us" for i in range(2)]


def test_deep_and_long_pages_take_seconds():
    start = time.perf_counter()
    assert texts_of(["<div>" * 5000 + "deep" + "</div>" * 5000] * 2) == ["deep"] * 2
    own = ["".join(f"<p id='p{i}-{n}'>Text {i} {n}</p>" for n in range(100)) for i in range(400)]
    assert texts_of(own)[7].count("\n") == 99
    assert time.perf_counter() - start < 20


def test_keys_are_drawn_per_shared_folder(spark, monkeypatch, tmp_path):
    keys = []
    for folder in ("a", "a", "b"):
        monkeypatch.setattr(pseudonyms, "job_folder", lambda _, name: str(tmp_path / folder / name))
        keys.append(pseudonyms.pseudonym_key(spark))
    assert keys[0] == keys[1] != keys[2] and min(map(len, keys)) == 64
    spark.conf.set(pseudonyms.KEY_SETTING, "own")
    assert pseudonyms.pseudonym_key(spark) == "own"
    spark.conf.unset(pseudonyms.KEY_SETTING)
