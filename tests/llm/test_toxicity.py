"""Toxic passages, on scores and texts made up for these tests."""

import random

from farebox.llm import toxicity


def plain_segments(scores: list[float], start: int = 0) -> list[tuple[int, int]]:
    """The best segment, then the best ones left and right of it."""
    best = max(((sum(scores[a:z]), -(z - a), -a, a, z) for a in range(len(scores)) for z in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 1e-9:
        return []
    a, z = best[3:]
    return [*plain_segments(scores[:a], start), (start + a, start + z - 1), *plain_segments(scores[z:], start + z)]


def test_segments_equal_repeated_search_for_the_best():
    rnd = random.Random(1)
    for _ in range(300):
        scores = [rnd.choice([-0.37, -0.37, -0.37, 0.1 + rnd.random()]) for _ in range(rnd.randint(0, 18))]
        places = [k for k, s in enumerate(scores) if s > 0]
        got = toxicity.segments(places, [scores[k] for k in places], gap=0.37)
        assert [(a, z) for a, z, _ in got] == plain_segments(scores)
        assert all(abs(s - sum(scores[a : z + 1])) < 1e-9 for a, z, s in got)


def made_up_texts(rnd: random.Random, n: int) -> list[tuple]:
    """Every fifth text has a passage with made-up insults."""
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    out = []
    for i in range(n):
        text = rnd.choices(words, k=rnd.randint(20, 300))
        if i % 5 == 0:
            text[10:10] = ["Gnarf,", "you", "blorg!", "ZZUPS"]
        out.append((i, " ".join(text), int(i % 5 == 0)))
    return out


def test_toxic_texts_are_found_and_their_passages_named(spark):
    rows = made_up_texts(random.Random(2), 600)
    table = spark.createDataFrame([*rows, (600, None, 0), (601, "", 0), (602, "12 !", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn(table.where("doc_id < 400").select("doc_id", "text"), table.select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.find_toxic(table.withColumnRenamed("toxic", "toxicity"), model).collect()}
    assert len(got) == 603 and all((got[i].toxicity >= 0.3) == bool(toxic) for i, _, toxic in rows)
    assert {p.passage for r in got.values() for p in r.toxic_passages} == {"Gnarf, you blorg! ZZUPS"}
    assert got[600].toxicity == got[601].toxicity == got[602].toxicity < 0.1


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    assert [r.toxicity for r in toxicity.find_toxic(docs, toxicity.learn(docs, labels)).collect()] == [0.0, 0.0]
    assert toxicity.find_toxic(docs.limit(0), toxicity.learn(docs.limit(0), labels.limit(0))).count() == 0
