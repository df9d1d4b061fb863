"""Languages of made-up pages with true, false and missing signs."""

from __future__ import annotations

import random
import time

import pytest

from feedmart.llm.languages import MARKUP, declared_language, identify_languages, learn_texts

WORDS = {"en": "the of and house with bread water", "de": "der und das haus mit brot wasser", "fr": "le et la maison avec pain eau"}


def text(rng: random.Random, language: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[language].split()) for _ in range(n))


def test_evidence_is_combined(spark):
    rng = random.Random(8)
    known = [(text(rng, lang, 30), lang) for lang in WORDS for _ in range(40)] + [(None, "en"), ("x", None)]
    model = learn_texts(spark.createDataFrame(known, "text string, lang string"), "text", "lang")
    assert model[0] == ["de", "en", "fr"]
    rows = []
    for lang, host in (("en", "a.example"), ("de", "www.b.beispiel"), ("fr", "c.exemple")):
        rows += [(len(rows) + k, f"http://{host}/{k}", f'<html lang="{lang}"><p>{text(rng, lang, 40)}</p>', lang) for k in range(30)]
    rows += [
        (900, "http://www.b.beispiel/x", "", "de"),  # only the host speaks
        (901, None, "<html lang=fr>", "fr"),  # only the markup speaks
        (902, "http://a.example/x", f'<html lang="de"><p>{text(rng, "fr", 80)}</p>', "fr"),  # the text outweighs both
        (903, None, None, None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, language string")
    got = {r.page_id: r for r in identify_languages(pages, model).collect()}
    assert len(got) == len(rows)
    assert [got[i].language for i, *_, lang in rows if lang] == [lang for *_, lang in rows if lang]
    assert 0 < got[903].probability <= 1


def test_a_page_is_no_evidence_for_itself(spark):
    model = learn_texts(spark.createDataFrame([(WORDS[x], x) for x in WORDS for _ in range(20)], "text string, lang string"), "text", "lang")
    rows = [(k, f"http://{x}.example{k % 2}/", WORDS[x]) for k, x in enumerate(["en", "de", "fr"] * 10)]
    alone = (100, "http://only.one/", "the der")
    pages = lambda *more: spark.createDataFrame([*rows, *more], "page_id long, url string, html string")
    chance = lambda got: next(r.probability for r in got.collect() if r.page_id == 100)
    # A host, domain and suffix of one page say as much as none at all.
    assert chance(identify_languages(pages(alone), model)) == pytest.approx(chance(identify_languages(pages((100, None, "the der")), model)))


@pytest.mark.parametrize("part", ["<script ", "<!-- ", "<style>", "<b", "<html lang", "&amp", "< "])
def test_long_pages_take_linear_time(spark, part):
    page = "maison " + part * (2_000_000 // len(part))
    start = time.monotonic()
    assert MARKUP.sub(" ", page).startswith("maison ")
    assert spark.createDataFrame([(page,)], "html string").select(declared_language("html")).first()[0] is None
    assert time.monotonic() - start < 20


def test_no_pages_and_no_model(spark):
    pages = spark.createDataFrame([(1, "http://a.b/", "<p>x")], "page_id long, url string, html string")
    none = learn_texts(spark.createDataFrame([], "text string, lang string"), "text", "lang")
    assert [(r.page_id, r.language) for r in identify_languages(pages, none).collect()] == [(1, None)]
    some = learn_texts(spark.createDataFrame([("the house", "en")], "text string, lang string"), "text", "lang")
    assert identify_languages(pages.limit(0), some).collect() == []
