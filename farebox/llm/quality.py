"""Quality rules as weak supervision: rules vote, and their agreement tells how far to trust each.

Every rule looks at one trait of a text (share of symbols, capitals, repetition ...)
and votes good, votes bad or abstains. No rule has to pass. Expectation-maximisation
over the vote patterns estimates how often each rule votes each way on good and on
bad texts; from that follows every document's probability of being good, and
documents at or above one half are kept. Two hard limits come first: a text needs
``MIN_WORDS`` words, and at most ``MAX_REPEATED`` per cent of them in repeated
passages.

All work is done by DataFrame expressions. Estimation runs on one row per vote
pattern, of which there are at most 3 to the power of the number of rules.

Defined results: a null text has no words and fails the word limit. Columns of the
input named like a result column are replaced by :func:`measure`.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import WORD, materialise, read_documents

MIN_WORDS = 20
MAX_REPEATED = 30
WINDOW = 8  # words in a passage that counts as repeated
LONG = 1000  # words from which a text's vocabulary is expected to grow more slowly than the text

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines",
            "n_distinct_words")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur at least twice, from the words' hashes."""
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    # Single look-ups: a slice would copy the whole array for every window.
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _with(placed, lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]).eqNullSafe(True)
                                                 | (F.get(s, i + 1)["h"] == x["h"]).eqNullSafe(True)))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        spans = _with(places, lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.get(p, i + 1) - x)))
        return F.aggregate(spans, F.lit(0), lambda total, x: total + x)

    counted = _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(hashes) < WINDOW, 0).otherwise(counted)


def measure(docs: DataFrame) -> DataFrame:
    """Add the traits in ``MEASURES`` to documents."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counts = _with(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.char_length(F.array_join(w, "")).alias("word_chars"),
        F.size(F.array_distinct(w)).alias("n_distinct_words"),
        _with(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).alias("n_repeat_words"),
    ))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return (
        docs.drop(*MEASURES)
        .withColumns({
            "_words": counts,
            "_lines": _with(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
            "n_symbols": count(r"[#*$%&|<>]").cast("long"),
            "n_capitals": count(r"\p{Lu}").cast("long"),
        })
        .withColumns({
            **{c: F.col(f"_words.{c}").cast("long") for c in ("n_words", "word_chars", "n_repeat_words", "n_distinct_words")},
            "n_lines": F.col("_lines.n").cast("long"),
            "n_dup_lines": (F.col("_lines.n") - F.col("_lines.distinct")).cast("long"),
        })
        .drop("_words", "_lines")
    )


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _below(value: Column, good: float, bad: float) -> Column:
    """1 (good) up to ``good``, -1 (bad) above ``bad``, 0 (abstain) between."""
    return F.when(value <= good, 1).when(value > bad, -1).otherwise(0)


def _room_for_words() -> Column:
    """What distinct words are measured against: all words, and beyond ``LONG`` words a bound that grows with their root.

    Long texts repeat words by nature; their vocabulary grows about like the square root of their length.
    """
    return F.greatest(F.least(F.col("n_words"), F.sqrt(LONG * F.col("n_words"))), F.lit(1))


def base_failed() -> Column:
    """Whether a text misses one of the hard limits."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def votes() -> dict[str, Column]:
    """One vote per rule, from the measures."""
    length = _share("word_chars", "n_words")
    return {
        "few_symbols": _below(_share("n_symbols", "n_words"), 0.02, 0.1),
        "few_capitals": _below(_share("n_capitals", "word_chars"), 0.1, 0.3),
        "new_passages": _below(_share("n_repeat_words", "n_words"), 0.25, 0.4),
        "new_lines": _below(_share("n_dup_lines", "n_lines"), 0.25, 0.4),
        "varied_words": -_below(F.col("n_distinct_words") / _room_for_words(), 0.2, 0.35),
        "word_length": F.when(length.between(3, 10), 1).when(length.between(2, 15), 0).otherwise(-1),
    }


# Starting belief, worth PRIOR_WEIGHT documents: share of votes (bad, abstain, good) per class.
PRIOR = {"good": (0.005, 0.045, 0.95), "bad": (0.15, 0.05, 0.8)}  # junk tends to fail one rule, not all
PRIOR_GOOD = 0.8
PRIOR_WEIGHT = 20.0
# No rule calls more than this share of good texts bad. Without the limit, a kind of junk that only one
# rule sees would be taken for a trait of good texts.
FALSE_ALARMS = 0.005


def log_odds(model: dict) -> Column:
    """Log odds of a good text, given its votes and the rules' estimated behaviour."""
    weights = [log(model["share"] / (1 - model["share"]))]
    for rule in votes():
        weights += [log(g / b) for g, b in zip(model["good"][rule], model["bad"][rule], strict=True)]
    # Looked up in one constant array, so that the compiled plan is the same for every model.
    table = F.array(*map(F.lit, weights))
    total = F.get(table, F.lit(0))
    for k, rule in enumerate(votes()):
        total = total + F.get(table, F.col(rule) + (3 * k + 2))
    return total


def fit(measured: DataFrame, rounds: int = 20, tolerance: float = 2e-4) -> dict:
    """How each rule votes on good and on bad texts, by expectation-maximisation over texts within the hard limits."""
    rules = list(votes())
    patterns = materialise(measured.where(~base_failed()).select(*[v.alias(r) for r, v in votes().items()])
                           .groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1))
    model = {"share": PRIOR_GOOD} | {c: dict.fromkeys(rules, p) for c, p in PRIOR.items()}
    each_vote = F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("vote")) for r in rules]))
    for _ in range(rounds):
        # Worked out once per pattern, before that is split into its votes: in each of the sums, the formula would fill the plan.
        judged = patterns.withColumn("good", F.col("n") / (1 + F.exp(-log_odds(model))))
        found = judged.select("n", "good", each_vote).groupBy("rule", "vote").agg(
            F.sum("good").alias("good"), F.sum(F.col("n") - F.col("good")).alias("bad")).collect()
        sums = dict.fromkeys([(c, r, v) for c in PRIOR for r in rules for v in (-1, 0, 1)], 0.0) | {
            (c, row["rule"], row["vote"]): row[c] for row in found for c in PRIOR}
        mass = {c: sum(sums[c, rules[0], v] for v in (-1, 0, 1)) for c in PRIOR}
        share = (mass["good"] + PRIOR_WEIGHT * PRIOR_GOOD) / (mass["good"] + mass["bad"] + PRIOR_WEIGHT)
        change, model = abs(share - model["share"]), {"share": share} | {
            c: {r: tuple((sums[c, r, v] + PRIOR_WEIGHT * p) / (mass[c] + PRIOR_WEIGHT)
                         for v, p in zip((-1, 0, 1), PRIOR[c], strict=True)) for r in rules} for c in PRIOR}
        model["good"] = {r: (min(bad, FALSE_ALARMS), abstain, good) for r, (bad, abstain, good) in model["good"].items()}
        if change < tolerance:
            break
    else:
        warnings.warn(f"the share of good texts still moved by {change:.2g} in the last of {rounds} rounds", stacklevel=2)
    return model


def judge(measured: DataFrame, model: dict) -> DataFrame:
    """Add ``quality`` (probability of a good text), ``base_failed`` and ``kept``."""
    rules = votes()
    return (
        measured.withColumns(rules).withColumn("quality", 1 / (1 + F.exp(-log_odds(model)))).drop(*rules)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns."""
    own = [F.col(f"_doc.`{c}`").alias(c) for c in docs.columns]
    # Measuring costs far more than writing: the measured documents are kept for the second reading.
    whole = materialise(measure(docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))).drop("text"))
    return judge(whole, fit(whole)).where("kept").select(*own)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = materialise(measure(read_documents(spark, data_dir).select("doc_id", "text")).drop("text"))
    return judge(measured, fit(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
