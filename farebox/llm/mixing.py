"""Mixing sources to target weights.

Every document gets a random but repeatable key. The documents of a source
form one line in key order, and the mix takes that line from its start until
the source's word budget is spent, going round again if the budget exceeds the
source. Where the cut falls is found from prefix sums: first over key ranges,
then over the rows of the one range that holds the cut. Texts never move, and
no source, however large, is gathered in one task.

Defined results: a null text has size 0 and is never taken; a null source is a
source of its own; rows that agree in both id and text share a key, and a cut
that falls on them is spread over them in proportion; an empty table gives an
empty mix. Columns of the input named like a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import few, materialise, read_documents, restored, set_aside, word_count

ROWS_PER_RANGE = 50_000


def with_size_and_key(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size`` (words) and ``mix_key`` (repeatable random number, 0 to 2^63 - 1)."""
    return docs.withColumns({
        "size": word_count(F.col("text")),
        "mix_key": F.xxhash64("doc_id", "text", F.lit(seed)).bitwiseAND(F.lit(2**63 - 1)),
    })


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights for the sources in code point order, null last, repeating ``cycle``.

    Ranks the distinct sources in one task: a short list, whatever the corpus.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (place % len(cycle) + 1).cast("int"))
    return sizes.select("source").distinct().withColumn("weight", weight)


def budgets(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Per source: rows, source_size and target.

    ``share`` of all words is dealt out by weight. A source gets at most
    ``max_epochs`` times its size; what it can't use is dealt to the others by
    weight, until no source is above its limit.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    totals = materialise(
        totals.alias("t").join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")))
        .select("t.*", "weight", (F.col("source_size") * float(max_epochs)).alias("most"))
    )
    level = 0.0  # words per unit of weight
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        row = totals.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, F.col("most"))).alias("used"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if not row.open:
            break
        raised = (share * row.words - (row.used or 0.0)) / row.open
        if raised <= level:
            break
        level = raised
    return totals.select("source", "rows", "source_size",
                         F.when(full, F.col("most")).otherwise(F.col("weight") * F.lit(level)).alias("target"))


def cuts(sizes: DataFrame, budget: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Per source, where its line is cut: whole ``epochs``, then all keys below ``cut_key``.

    ``cut_words`` of the ``cut_size`` words at ``cut_key`` itself are taken.
    """
    goal = F.round("target").cast("long")
    plan = budget.withColumns({
        "epochs": F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0),
        "bits": F.ceil(F.log2(F.greatest(F.col("rows") / rows_per_range, F.lit(1.0)))).cast("int"),
    }).withColumn("rest", goal - F.col("epochs") * F.col("source_size"))

    ranged = (
        sizes.select("source", "mix_key", "size").alias("s")
        .join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
        .select("s.*", "rest", F.expr("shiftright(mix_key, 63 - bits)").alias("range"))
    )
    # Running sums over the key ranges of each source find the range that holds the cut ...
    so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = (
        ranged.groupBy("source", "range", "rest").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
        .select("source", "range", "before")
    )
    # ... and running sums over its keys find the cut.
    within = Window.partitionBy("source").orderBy("mix_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        ranged.alias("r").join(held.alias("h"), F.col("r.source").eqNullSafe(F.col("h.source"))
                               & (F.col("r.range") == F.col("h.range")))
        .groupBy("r.source", "mix_key", "rest", "before").agg(F.sum("size").alias("cut_size"))
        .withColumn("start", F.col("before") + F.sum("cut_size").over(within) - F.col("cut_size"))
        .where((F.col("start") < F.col("rest")) & (F.col("rest") <= F.col("start") + F.col("cut_size")))
        .select("source", F.col("mix_key").alias("cut_key"), "cut_size",
                (F.col("rest") - F.col("start")).alias("cut_words"))
    )
    return materialise(
        plan.alias("p").join(found.alias("f"), F.col("p.source").eqNullSafe(F.col("f.source")), "left")
        .select("p.source", "source_size", "target", "epochs", "cut_key", "cut_size", "cut_words")
    )


def take(sized: DataFrame, cut: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words taken, repeats counted) to each document."""
    last = (
        F.when(F.col("mix_key") < F.col("cut_key"), F.col("size"))
        .when(F.col("mix_key") == F.col("cut_key"), F.floor(F.col("size") * F.col("cut_words") / F.col("cut_size")))
        .otherwise(0)
    )
    return (
        sized.drop("source_size", "target", "taken").alias("d")
        .join(few(cut).alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
        .select("d.*", "source_size", "target", (F.col("epochs") * F.col("size") + last).cast("long").alias("taken"))
    )


def mix(docs: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, max_epochs: int = 2,
        seed: int = 0) -> DataFrame:
    """Documents with the words the mix takes of each; see the module text."""
    sized = with_size_and_key(docs, seed)
    sizes = materialise(sized.select("source", "mix_key", "size"))
    return take(sized, cuts(sizes, budgets(sizes, cyclic_weights(sizes, cycle), share, max_epochs)))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, texts whole.

    The document that a source's cut goes through stays if at least half of it
    lies before the cut.
    """
    times = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(0).cast("int")
    taken = mix(set_aside(docs, "doc_id", "text", "source"), **options).withColumn("copy", F.explode(F.array_repeat(F.lit(0), times)))
    return taken.select(restored(taken.select("doc_id", "text", "source"), docs.columns))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weight takes of every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
