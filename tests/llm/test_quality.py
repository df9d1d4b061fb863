"""Quality measures against plain Python, and verdicts on hosts built for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from feedmart.llm.quality import quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    w = WORD.findall(text)
    windows = Counter(zip(w, w[1:], w[2:]))
    hit = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
    lines = Counter(x for x in text.split("\n") if WORD.search(x))
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(hit)


def made_up_texts() -> list[str | None]:
    """Invented texts with odd white space, repeated lines and empty ends."""
    rng = random.Random(5)
    odd = [None, "", "\n", "\n\n", "a", "a\n", "\na", "a\na\n\na ", "x y z x y z x", " a\n a\na", "é$ é$ é$ |", "a\r\na\r\n", "a a a"]
    parts = ["the", "of", "ñandú", "#", "<b>", "\n", "\n\n", "\t", "tail\n", "same line\n", "\x0b", " ", "😀"]
    return odd + [" ".join(rng.choice(parts) for _ in range(rng.randrange(1, 200))) for _ in range(200)]


def test_measures_equal_plain_python(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, f"s{i % 3}", 7) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    for r in quality_verdicts(docs.repartition(3)).collect():
        got = measures(texts[r.row.doc_id])
        assert tuple(r.measures) == got, texts[r.row.doc_id]
        assert r.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])
        assert not (r.kept and r.base_failed)


def test_a_bad_host_loses_its_good_documents_and_a_small_one_is_shrunk(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [("bad", "spam")] * 300 + [("bad", good)] * 5 + [("tiny", "spam"), ("tiny", good), (None, good)]
    rows += [(f"fine{h}", good) for h in range(30) for _ in range(20)]
    docs = spark.createDataFrame(rows, "source string, text string")
    kept = {(r.row.source, r.row.text == good): r.kept for r in quality_verdicts(docs).collect()}
    assert kept[("bad", True)] is False and kept[("tiny", True)] and kept[(None, True)] and kept[("fine1", True)]
    assert kept[("tiny", False)] is False


def test_a_host_of_code_keeps_what_breaks_no_rule(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    code = " ".join(f"*a{i} | b{i};" for i in range(60))
    docs = spark.createDataFrame([("code", code)] * 300 + [("code", plain)] * 5 + [("prose", plain)] * 300, "source string, text string")
    kept = {(r.row.source, r.row.text == plain): r.kept for r in quality_verdicts(docs).collect()}
    assert kept == {("code", False): False, ("code", True): True, ("prose", True): True}


def test_no_documents(spark):
    assert quality_verdicts(spark.createDataFrame([], "source string, text string")).collect() == []
