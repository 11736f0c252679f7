"""Spelling variants against a comparison of all pairs, on words made up for these tests."""

import random
import re
from collections import Counter

from farebox.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def made_up_texts() -> list[str | None]:
    rnd = random.Random(9)
    words = ["".join(rnd.choice("abéÿ") for _ in range(rnd.randint(5, 9))) for _ in range(400)]
    words += ["receive", "recieve", "receve", "receives", "Received", "aaaaaaa", "aaaaaa", "x" * 3000, "x" * 2999]
    texts = [" ".join(w for w in words for _ in range(int(60 / rnd.randint(1, 60)))) for _ in range(12)]
    return [*texts, "letter! " * 700, "Letters " * 60 + "letterss " * 6, None, "", "12 \n ?"]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)).collect()}
    lower = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, close = {}, {}
    for w, n in words.items():
        close[w] = [v for v in words if near(v, w)]
        best = min(close[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 5 * n else None
    assert set(got) == set(words) and any(forms[f] for f in forms.values() if f)
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert tuple(got[w]) == (w, forms[w], root, n, len(close[w]), words.get(forms[w]))


def test_a_full_filter_changes_no_result(spark):
    vocabulary = spark.createDataFrame([(w, 7) for w in ("letters", "lettera", "letter", "better", "fetters")], "word string, n long")
    some, all_pass = ({tuple(r) for r in spelling.near_words(vocabulary, filter_bytes=size).collect()} for size in (1 << 20, 8))
    assert some == all_pass and ("letters", "fetters", 7) in some and len(some) == 10


def test_no_texts_give_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
