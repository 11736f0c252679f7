"""Corpus operators against brute force, on small tables made up for these tests.

The tables include null cells, repeated rows, a very long text, empty texts and
columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import (
    language_id,
    language_model,
    mixing,
    near_duplicates,
    pieces,
    quality,
    repeated_text,
    sharding,
    token_counts,
    top_k,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(30, 120))) for _ in range(40)]
    passage = " ".join(rnd.choice(vocabulary) for _ in range(60))
    texts += [texts[0], texts[0], texts[1] + " end", texts[2][:200] + passage, passage + texts[3], "ab " * 200, "x" * 3000,
              "", " \n ", "short", "a\n" + passage, " ".join(rnd.choice(vocabulary) for _ in range(20_000)), "€▁ 😀 <|endoftext|>"]
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "a", "b", None)[i % 4], "?") for i, t in enumerate(texts)]
    return rows + [(len(rows), None, "en", "a", None), (len(rows) + 1, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_text_equals_brute_force(docs, rows):
    found = {r.doc_id: r for r in repeated_text.without_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {i for k, w in enumerate(own) if w in seen for i in range(k, k + 50)}
        seen.update(own)
        left = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        r = found[doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data), len(gone), spans, hashlib.sha256(left).hexdigest())


def test_repeated_text_is_cut_at_every_place_of_a_document(spark):
    rnd = random.Random(3)
    text = "".join(rnd.choice("abcdefgh") for _ in range(300))  # made up; the second document has it three times
    docs = spark.createDataFrame([(1, text[100:160]), (2, f"{text} {text} {text}")], "doc_id long, text string")
    r = repeated_text.without_repeats(docs).where("doc_id = 2").first()
    left = text[:100] + text[160:]
    assert (r.n_removed, r.n_spans, r.kept_text) == (180, 3, f"{left} {left} {left}")


def test_repeat_groups_list_every_occurrence(docs, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    groups: dict[int, set] = {}
    for r in repeated_text.repeat_groups(docs).collect():
        groups.setdefault(r.group_id, set()).add((r.doc_id, r.start_byte, r.end_byte))
    assert len(groups) > 10
    covered: dict[int, set] = {i: set() for i in texts}
    for places in groups.values():
        (passage,) = {texts[i][a:z] for i, a, z in places}
        assert len(passage) >= 50
        every = {(i, k, k + len(passage)) for i, t in texts.items() for k in range(len(t)) if t.startswith(passage, k)}
        assert places == every
        for i, a, z in places:
            covered[i].update(range(a, z))
    seen: dict[bytes, set] = {}
    for i, t in texts.items():
        for k in range(len(t) - 49):
            seen.setdefault(t[k : k + 50], set()).add(i)
    for i, t in texts.items():
        assert covered[i] == {b for k in range(len(t) - 49) if len(seen[t[k : k + 50]]) > 1 for b in range(k, k + 50)}


def test_near_duplicates_equal_brute_force(docs, rows):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    first: dict[str, int] = {}
    for i, t, *_ in rows:
        if t is not None:
            first.setdefault(t, i)
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for t, i in first.items() if (w := WORDS.findall(t))}
    for i, t, *_ in rows:
        links = [j for j, s in sets.items() if t is not None and first[t] in sets and j != first[t]
                 and len(s & sets[first[t]]) >= 0.8 * len(s | sets[first[t]])]
        assert found[i].n_links == len(links)
        assert all(found[j].class_id == found[i].class_id for j in links)
        assert found[i].text_id == (first[t] if t is not None else i)


def test_many_near_copies_stay_one_group(spark):
    base = [f"w{k}" for k in range(200)]
    texts = [(i, " ".join([*base[:k], f"new{i}", *base[k + 1 :]])) for i in range(1500) for k in [i % 200]]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert found.agg(F.min("n_links"), F.max("class_id")).first()[:] == (1499, 0)


def test_partners_lie_at_the_threshold_and_prefixes_are_shortened_until_most_meet():
    rnd = np.random.default_rng(3)
    sizes = rnd.integers(5, 300, 3000)
    at = np.append(0, np.cumsum(sizes))
    runs = rnd.integers(0, 2**63, at[-1], dtype=np.uint64)
    runs[at[7] : at[8]] = runs[at[7]]  # a text that repeats one run
    kept, kept_at = near_duplicates.partners(runs, at, 0.8)
    for k in range(len(sizes)):
        own, part = set(runs[at[k] : at[k + 1]].tolist()), set(kept[kept_at[k] : kept_at[k + 1]].tolist())
        assert part <= own
        assert len(part) == math.ceil(0.8 * len(own) - 1e-9)
    signed, others = (near_duplicates.signatures(*x, 40) for x in ((runs, at), (kept, kept_at)))
    longest = near_duplicates.shared_prefix(signed, others, 4)
    for length in range(1, 5):  # as often as independent MinHash values would agree
        assert abs((longest >= length).mean() - (1 - (1 - 0.81**length) ** 10)) < 0.01
    met = dict(Counter(longest.tolist()))
    assert [near_duplicates.prefix_length(met, 0.8, 10, 4, recall) for recall in (0.98, 0.998, 0.9999)] == [4, 3, 2]
    assert near_duplicates.prefix_length(met | {2: 500}, 0.8, 10, 4, 0.98) == 2  # the corpus does worse than calculated
    assert near_duplicates.prefix_length({}, 0.8, 10, 4, 0.999) == 3


def test_pairs_at_the_threshold_are_found(spark):
    rnd = random.Random(11)
    texts = []
    for i in range(0, 2000, 2):  # 96 runs, of which the shorter text has 77 (80.2%)
        words = [f"{i}x{rnd.random()}" for _ in range(100)]
        texts += [(i, " ".join(words)), (i + 1, " ".join(words[:81]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert found.where("n_links = 1 AND class_id = doc_id - doc_id % 2").count() >= 0.997 * len(texts)


def test_top_k_equals_brute_force(spark):
    rnd = random.Random(1)
    vectors = [(i, [rnd.gauss(0, 0.3) for _ in range(20)]) for i in range(300)]
    vectors += [(300, None), (301, [math.nan] * 20), (302, [None] * 20), (303, vectors[20][1]), (304, [])]
    got = top_k.exact_top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5)
    stored = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in
              spark.createDataFrame([v for v in vectors if v[0] < 300 or v[0] == 303], "vec_id long, embedding array<float>").collect()}
    want = set()
    for q in range(0, 300, 20):
        best = sorted((-sum(a * b for a, b in zip(stored[q], v, strict=True)), i) for i, v in stored.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_base_score_equals_word_counts(docs, rows):
    got = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") % 5 != 0).collect()}
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    texts = {i: [*WORDS.findall((t or "").translate(lower)), "\n"] for i, t, *_ in rows}
    counts = Counter(w for i, t in texts.items() if i % 5 for w in t)
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, t in texts.items():
        assert got[i].n_tokens == len(t) and got[i].n_known == sum(w in counts for w in t)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 0.1) / total) for w in t), rel_tol=1e-9)
        assert math.isfinite(got[i].score) and got[i].score < 0


def test_rare_kinds_of_text_are_learnt_from_a_large_table(spark):
    # Made up: four million tokens of one kind, and twenty texts that each repeat two words of their own.
    common = spark.range(400).select(F.col("id").alias("doc_id"), F.expr("repeat('one two three four five six seven eight ', 1250)").alias("text"))
    rare = spark.range(400, 420).select(F.col("id").alias("doc_id"), F.expr("repeat(concat('left', id, ' right', id, ' '), 500)").alias("text"))
    got = language_model.score(common.unionByName(rare), F.lit(True)).where("doc_id >= 400")
    assert got.agg(F.min((F.col("score") - F.col("base_score")) / F.col("n_tokens"))).first()[0] > 0.5


def test_token_counts_equal_the_tokenizer(docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = Tokenizer.from_file(file).encode
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, file).collect()}
    assert got == {i: len(encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows}


def test_pieces_decode_to_the_text(docs, rows):
    got = {r.doc_id: r.decoded for r in pieces.encode_texts(docs, pieces.default_vocabulary()).collect()}
    assert got == {i: t for i, t, *_ in rows}


def test_languages_are_told_apart(spark):
    rnd = random.Random(3)
    words = {"en": ["the", "and", "house", "with", "thing"], "de": ["der", "und", "haus", "mit", "ding"]}
    rows = [(i, " ".join(rnd.choices(words[x], k=12)), x) for i in range(200) for x in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame([*rows, (200, "12 !", "en"), (201, None, "en")], "doc_id long, text string, lang string")
    langs, logs = language_id.learn(docs.where("doc_id < 150"))
    got = {r.doc_id: r for r in language_id.identify(docs.drop("lang"), langs, logs).collect()}
    assert all(got[i].lang_pred == x for i, _, x in rows[150:])
    assert got[200].lang_pred == got[201].lang_pred == "und" and got[201].score == 0


def test_language_scores_equal_plain_naive_bayes_whatever_the_neighbours(spark):
    # Made up: short texts, so that every n-gram counts, with and without letters next to each other.
    rnd = random.Random(6)
    texts = [(i, " ".join(rnd.choices(["ab", "ba", "c1d", "Éa"] if i % 2 else ["xy", "yb", "a"], k=rnd.randint(1, 4))), "pq"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    langs, logs = language_id.learn(docs)

    def grams(text: str) -> list[str]:
        line = "   " + "".join(c if c.isalpha() else " " for c in text.lower()) + "    "
        return [line[k : k + n] for n in (1, 2, 3, 4) for k in range(len(line) - 3)]

    counts = {x: Counter(g for _, t, y in texts if y == x for g in grams(t)) for x in "pq"}
    alone, together = ({r.doc_id: r.score for r in language_id.identify(docs.withColumn("has_letter", F.lit(1)).repartition(n).orderBy(F.desc("doc_id")), langs, logs).collect()}
                       for n in (1, 20))
    assert langs == ["p", "q"] and alone == together
    singles = {i: language_id.identify(docs.where(F.col("doc_id") == i), langs, logs).first().score for i in (0, 7, 31)}
    assert all(alone[i] == s for i, s in singles.items())
    for i, t, _ in texts:
        total = {x: sum(math.log((counts[x][g] + 0.5) / (sum(counts[x].values()) + 0.5 * 2**16)) for g in grams(t)) for x in "pq"}
        assert math.isclose(alone[i], 1 / (1 + math.exp(-abs(total["p"] - total["q"]))), rel_tol=1e-3)


def test_quality_measures_equal_brute_force(docs, rows):
    got = {r.doc_id: r for r in quality.measure(docs).collect()}
    for i, text, *_ in rows:
        words = WORDS.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        again = {p for k, w in enumerate(windows) if counts[w] > 1 for p in range(k, k + 8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_symbol_junk_goes_and_clean_text_stays(spark):
    rnd = random.Random(2)
    words = ["plain", "text", "about", "many", "small", "things", "and", "people", "who", "walk"]
    clean = [(i, " ".join(f"{rnd.choice(words)}{rnd.randint(0, 99)}" for _ in range(60))) for i in range(300)]
    junk = [(i, " ".join(f"{rnd.choice(words)}{rnd.randint(0, 99)}### $$" for _ in range(60))) for i in range(300, 340)]
    kept = quality.good_documents(spark.createDataFrame(clean + junk, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == set(range(300))


def test_few_different_words_are_seen_in_texts_of_every_length(spark):
    # Made up: clean texts use words as often as their rank suggests, junk draws from thirty words in random order.
    rnd = random.Random(4)
    lengths = (1000, 1001, 3000, 20_000)
    clean = [(1, " ".join(f"word{int(20_000 ** rnd.random())}" for _ in range(n))) for n in lengths]
    junk = [(-1, " ".join(f"word{rnd.randint(1, 30)}" for _ in range(n))) for n in lengths]
    measured = quality.measure(spark.createDataFrame(clean + junk, "expected int, text string"))
    got = measured.select("expected", quality.votes()["varied_words"].alias("vote")).collect()
    assert len(got) == 8 and all(r.vote == r.expected for r in got)


def test_mix_meets_its_targets(docs, rows):
    got = mixing.mix(docs).select("source", "size", "source_size", "target", "taken").collect()
    assert len(got) == len(rows)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 2 * r.size for r in own)
    assert math.isclose(sum({r.source: r.target for r in got}.values()), 1.5 * sum(r.size for r in got))


def test_shards_are_even_and_gapless(docs, rows):
    got = sharding.shard(docs).collect()
    slots = [sorted(r.slot for r in got if r.shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sorted(r.doc_id for r in got) == [i for i, *_ in rows]


def test_documents_lie_in_shards_in_the_order_of_a_hilbert_curve(docs, rows):
    for dims, bits in ((2, 3), (3, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        walk = cells[np.argsort(sharding.hilbert_index(cells, bits))]
        assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()  # every step leads to a neighbour

    def spread(value, values):
        return sorted(values, key=lambda v: (v is not None, v or "")).index(value) * 256 // len(values)

    langs, sources = ({r[k] for r in rows} for k in (2, 3))
    cells = np.array([(spread(lang, langs), spread(source, sources), min(255, int(math.log2(len((t or "").encode()) + 1) * 256 / 40))) for _, t, lang, source, _ in rows])
    want = [rows[k][0] for k in np.lexsort(([r[0] for r in rows], sharding.hilbert_index(cells)))]
    assert [r.doc_id for r in sorted(sharding.shard(docs).collect(), key=lambda r: (r.shard, r.slot))] == want


def test_written_shards_hold_every_row_once(spark, tmp_path):
    # Made up: rows without id, with equal ids, and equal in everything.
    table = [(None, "a", "en", "x", 9), (None, "a", "en", "x", 9), (1, "b", None, None, 9), (1, None, "de", "x", 9), *[(k, "t" * k, "en", "y", 9) for k in range(40)]]
    sharding.write_shards(spark.createDataFrame(table, "doc_id long, text string, lang string, source string, shard int"), f"{tmp_path}/shards")
    got = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(tuple(r) for r in got.select("doc_id", "text", "lang", "source").collect()) == Counter(r[:4] for r in table)
    assert sorted(r["count"] for r in got.groupBy("shard").count().collect()) == [5] * 4 + [6] * 4


def test_targets_follow_weights_and_limits(spark):
    sizes = {"a": 100, "b": 1000, "c": 60, "d": 700, None: 5000}
    docs = spark.createDataFrame([(k, "w " * (n // 10), s) for k, (s, n) in enumerate((s, n) for s, n in sizes.items() for _ in range(10))], "doc_id long, text string, source string")
    weights, left, targets = dict(zip(sizes, (3, 1, 2, 3, 1), strict=True)), 1.5 * sum(sizes.values()), {}
    while True:  # share out; whoever is above twice its size gets just that, and the rest is shared anew
        level = left / sum(w for s, w in weights.items() if s not in targets)
        full = [s for s, w in weights.items() if s not in targets and w * level > 2 * sizes[s]]
        if not full:
            break
        targets |= {s: 2 * sizes[s] for s in full}
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    targets |= {s: w * level for s, w in weights.items() if s not in targets}
    got = {r.source: r.target for r in mixing.mix(docs).select("source", "target").distinct().collect()}
    assert set(got) == set(targets) and all(math.isclose(got[s], t) for s, t in targets.items())


def test_pieces_have_the_highest_score_of_all_segmentations():
    # A vocabulary made up for this test: single letters cheap to beat, and longer pieces that overlap.
    rnd = random.Random(8)
    single = [bytes([b]) for b in range(256)]
    longer = sorted({p.encode() for p in [" a", " ab", "ab", "ba", "aba", "bab", "abab", "baa", "cab", " c", "ca", "bca"]})
    names = [*single, b" ", b"a", b"b", b"c", *longer]
    scores = np.array([0.0] * 256 + [-rnd.uniform(3, 5) for _ in range(4)] + [-rnd.uniform(4, 8) for _ in longer])
    vocabulary = pieces.Vocabulary(names, scores, np.arange(256), np.arange(len(names)) >= 256)
    table = dict(zip(names[256:], scores[256:], strict=True))
    texts = [" ".join("".join(rnd.choices("abc", k=rnd.randint(1, 9))) for _ in range(3)) for _ in range(100)]
    for text, ids in zip(texts, vocabulary.encode(texts).to_pylist(), strict=True):
        line = f" {text}".encode()
        best = [0.0, *[-math.inf] * len(line)]
        for end in range(1, len(line) + 1):
            best[end] = max(best[k] + table.get(line[k:end], -math.inf) for k in range(end))
        assert b"".join(names[i] for i in ids) == line and math.isclose(sum(scores[i] for i in ids), best[-1])


@pytest.mark.parametrize("job", [
    repeated_text.without_repeats, near_duplicates.near_duplicates, quality.good_documents, mixing.mixed_documents,
    lambda d: pieces.encode_texts(d, pieces.default_vocabulary()), lambda d: token_counts.count_tokens(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    lambda d: top_k.exact_top_k(d.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")), F.lit(True)),
    sharding.shard, lambda d: language_model.score(d, F.lit(True)), lambda d: language_id.identify(d, *language_id.learn(d)),
], ids=["repeats", "near", "quality", "mix", "pieces", "tokens", "top", "shard", "score", "language"])
def test_empty_table_gives_no_rows(no_docs, job):
    assert job(no_docs).count() == 0
