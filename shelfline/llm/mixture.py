"""Mixes sources to target weights.

Sources form a tree, such as domain, language, source. A budget of tokens is
passed down from the root: at each node the children share it by their
weights, and what a child can't supply goes to its siblings. A node is never
given more than its leaves can supply, so a shortage leaves a family only when
the whole family is short.

Each leaf then fills its budget from its documents in a seeded order: whole
epochs first, each in an order of its own, then the longest beginning of the
next epoch that fits. Documents longer than all that is left are passed over.
Where a leaf still leaves a good part of its budget unused, that part goes down
the tree again, to its siblings first.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.staging import look_up, saved

#: Documents of a leaf whose running total one task computes.
ROWS_PER_SLICE = 20_000
#: Part of its budget that a leaf may leave unused before others get it.
UNUSED = 0.01


def word_count(text_col: str = "text") -> Column:
    """Tokens of a text, counted as runs of other than white space."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long")


def _level(siblings: list, budget: str) -> Column:
    """What is left of ``budget`` for a child and the siblings that run dry
    after it, for each unit of their weight."""
    order = Window.partitionBy(*siblings).orderBy(F.col("supply") / F.col("weight"), "node")
    dry = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (F.col(budget) - dry) / weight


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict], total: float) -> DataFrame:
    """``leaves`` (the ``levels`` and a ``supply`` of tokens each) with the
    ``budget`` of each leaf.

    ``weights`` has, by level, the weight of each value among its siblings;
    a value that isn't listed weighs 1, and one of weight 0 gets nothing.
    """
    spark = leaves.sparkSession
    family = leaves.select(*levels, F.col("supply").cast("double").alias("supply"))
    for level in levels:
        given = [(str(k), float(w)) for k, w in weights.get(level, {}).items()]
        table = spark.createDataFrame(given, "value string, weight double")
        family = (
            family.join(F.broadcast(table), F.col(level).cast("string") == F.col("value"), "left")
            .withColumn(f"_w_{level}", F.coalesce("weight", F.lit(1.0))).drop("value", "weight")
        )
    family = family.where(prod((F.col(f"_w_{level}") for level in levels), start=F.lit(1.0)) > 0)
    given = None
    for depth, level in enumerate(levels):
        parent, own = levels[:depth], levels[: depth + 1]
        nodes = family.groupBy(*own).agg(F.sum("supply").alias("supply"), F.first(f"_w_{level}").alias("weight"))
        nodes = nodes.withColumn("node", F.col(level))
        if given is None:
            nodes = nodes.withColumn("given", F.lit(float(total)))
        else:
            same = [F.col(f"n.{c}").eqNullSafe(F.col(f"p.{c}")) for c in parent]
            nodes = nodes.alias("n").join(given.alias("p"), same).select("n.*", F.col("p.budget").alias("given"))
        siblings = parent or [F.lit(0)]
        # Each child gets its weight times one level, but no more than it can
        # supply. The level that spends the whole budget is the largest of these.
        nodes = nodes.withColumn("level", _level(siblings, "given"))
        highest = F.max("level").over(Window.partitionBy(*siblings))
        given = nodes.select(*own, "supply", F.least("supply", F.col("weight") * highest).alias("budget"))
    return given


def mix(
    docs: DataFrame,
    levels: list[str],
    weights: dict[str, dict],
    total_share: float = 1.0,
    epochs: int = 2,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that make up the mix, each with its ``epoch`` (from 0)
    and its ``tokens``.

    The mix has ``total_share`` of the tokens of ``docs``, as far as the
    weights allow it without using a document more than ``epochs`` times. A
    leaf never exceeds its budget, which grows by what others can't use. Null values of a level are a value like
    others. Texts without words cost nothing; a leaf that has no other is used
    once. Rows with the same id are drawn together.
    """
    leaf = F.xxhash64(*levels, *[F.col(c).isNull() for c in levels])
    docs = docs.withColumns({"_leaf": leaf, "_id": F.col(id_col).cast("string"), "tokens": word_count(text_col)})
    rows = saved(docs.select(*levels, "_leaf", "_id", "tokens"), "mixture")
    leaves = rows.groupBy("_leaf", *levels).agg(F.sum("tokens").alias("has"), F.count(F.lit(1)).alias("rows"))
    leaves = saved(leaves.withColumn("supply", F.col("has").cast("double") * epochs), "mixture_leaves")
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    while True:
        given = budgets(leaves, levels, weights, total * total_share)
        plan = _filled(rows, leaves.join(given.drop("supply"), [leaves[c].eqNullSafe(given[c]) for c in levels]), epochs, seed)
        short = plan.where(F.col("budget") - F.col("_used") >= F.greatest(F.lit(1.0), F.col("budget") * UNUSED))
        if short.isEmpty():
            break
        # A leaf that can't use its budget supplies no more than what it used.
        used = short.select("_leaf", F.col("_used").alias("_most"))
        leaves = saved(
            leaves.join(used, "_leaf", "left").withColumn("supply", F.coalesce("_most", "supply")).drop("_most"), "mixture_leaves"
        )
    picked = _drawn(docs, plan.drop("budget", "_used"), seed)
    fits = (F.col("_draw") <= F.col("_cut")) & (F.col("tokens") <= F.col("_rest"))
    times = F.col("_full") + F.when(fits, 1).otherwise(0)
    return (
        picked.withColumn("_times", times).where("_times > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
        .drop("_leaf", "_id", "_draw", "_times", "_full", "_slices", "_rest", "_cut")
    )


def _filled(rows: DataFrame, leaves: DataFrame, epochs: int, seed: int) -> DataFrame:
    """How each leaf fills its ``budget``: whole epochs (``_full``), the place up
    to which it draws from the next one (``_cut``), and the tokens that gives
    (``_used``)."""
    full = F.when(F.col("has") == 0, 1).otherwise(F.least(F.floor(F.col("budget") / F.col("has") + 1e-9), F.lit(epochs)))
    leaves = leaves.select("_leaf", "budget", "has", full.cast("int").alias("_full"), F.ceil(F.col("rows") / ROWS_PER_SLICE).alias("_slices"))
    rest = F.floor(F.col("budget") - F.col("_full") * F.col("has") + 1e-6)
    plan = saved(leaves.withColumn("_rest", F.when((F.col("_full") < epochs) & (rest > 0), rest).otherwise(-1)), "mixture_plan")
    used = F.col("_full") * F.col("has") + F.coalesce("_part", F.lit(0))
    cuts = _cuts(_drawn(rows, plan.select("_leaf", "_full", "_slices", "_rest"), seed))
    return saved(plan.join(cuts, "_leaf", "left").withColumn("_used", used).drop("has", "_part"), "mixture_plan")


def _drawn(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Rows with the plan of their leaf and their place (``_draw``, 62 bits) in
    the order of its last epoch, the one that may end early."""
    place = F.shiftrightunsigned(F.xxhash64("_id", F.lit(seed), "_full"), 2)
    return look_up(rows, plan, "_leaf", "inner").withColumn("_draw", place)


def _cuts(drawn: DataFrame) -> DataFrame:
    """The last place of each leaf (``_cut``) up to which its documents fit into
    the rest of its budget, and their tokens (``_part``). Documents longer than
    the whole rest are passed over.

    Totals of slices of the order show in which slice the rest runs out; only
    that slice is added up document by document.
    """
    drawn = drawn.where("_rest > 0 AND tokens <= _rest").withColumn("slice", F.floor(F.col("_draw") / (float(1 << 62) / F.col("_slices"))))
    slices = drawn.groupBy("_leaf", "slice", "_rest").agg(F.sum("tokens").alias("own"), F.max("_draw").alias("last"))
    upto = F.sum("own").over(Window.partitionBy("_leaf").orderBy("slice"))
    slices = slices.withColumn("upto", upto)
    whole = slices.where("upto <= _rest").select("_leaf", F.col("last").alias("_cut"), F.col("upto").alias("_part"))
    open_slice = (
        slices.where("upto > _rest AND upto - own <= _rest").select("_leaf", "slice", (F.col("upto") - F.col("own")).alias("before"))
    )
    within = Window.partitionBy("_leaf").orderBy("_draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    part = (
        drawn.join(open_slice, ["_leaf", "slice"]).withColumn("used", F.col("before") + F.sum("tokens").over(within))
        .where("used <= _rest").select("_leaf", F.col("_draw").alias("_cut"), F.col("used").alias("_part"))
    )
    return whole.unionByName(part).groupBy("_leaf").agg(F.max("_cut").alias("_cut"), F.max("_part").alias("_part"))
