"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Where the target exceeds the
source, each document is first taken a whole number of times. The rest of the
target is filled by an unequal-probability sample: documents are ranked by
``odds(random) / odds(inclusion)`` and taken from the front until the next one
does not fit. Further documents then close the gap that is left, the best
fitting first. Longer documents have a smaller chance of an extra copy, so
that no single long text makes up much of what repeats.

The outcome fits in one row per source: how many whole copies it gives, the
rank up to which documents are taken once more, and the few that close the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.llm.storage import checkpointed, stored

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
BINS = 1 << 14
CLOSE = 0.01  # part of the target that may be missing or too much
CLOSING_ROUNDS = 16


def n_words(text: str) -> Column:
    """Words of a text, split at ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Adds the ``target`` in words to a table of ``source`` and ``source_size``.

    Sources sorted by name, null last, weigh as ``weights`` say, repeating.
    The targets add up to the size of all sources. A source stops at
    ``max_copies`` times its size; what it leaves goes to the others by weight.
    There is one row per source, so ranking them in one task is cheap.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (rank % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("most", F.lit(float(max_copies)) * F.col("source_size"))
    # Sources reach their limit in order of limit / weight, each at the level
    # that the words and weights not yet used up allow; for the others the
    # first such level, the highest, holds.
    earlier = Window.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = weighed.withColumn("level", words_left / weight_left)
    free = F.col("most") > F.col("level") * F.col("weight")
    shared = levelled.withColumn("shared", F.max(F.when(free, F.col("level"))).over(everything))
    target = F.least("most", F.coalesce(F.col("shared") * F.col("weight"), F.col("most")))
    return shared.withColumn("target", target).drop("weight", "most", "level", "shared")


def _size(docs: DataFrame, seed: int) -> DataFrame:
    """Words and random number of each document; the same document always draws the same."""
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52))
    return docs.withColumns({"_size": n_words("text"), "_draw": (draw + 0.5) / float(1 << 52)})


def _order() -> Column:
    """The Pareto rank; inclusion chances go with the size to the power of -1/4."""
    chance = F.least(F.col("_rest") / F.col("_spread") * F.pow("_size", F.lit(-0.25)), F.lit(1.0))
    odds = F.col("_draw") / (1 - F.col("_draw")) * (1 - chance) / chance
    return F.when((F.col("_size") > 0) & (F.col("_rest") > 0), odds)


def _bin(order: Column) -> Column:
    return F.floor(BINS * order / (1 + order))


def _plan(sized: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Per source its size, target, whole copies and the rank that limits the extra copies."""
    sizes = sized.groupBy(F.col("source")).agg(
        F.sum("_size").alias("source_size"),
        F.sum(F.when(F.col("_size") > 0, F.pow("_size", F.lit(0.75))).otherwise(0.0)).alias("_spread"))
    whole = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(max_copies))
    rest = F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0))
    sources = stored(source_targets(sizes, weights, max_copies).withColumn("_whole", whole).withColumn("_rest", rest)
                     .withColumnRenamed("source", "_name"), "mix-sources")

    ranked = (sized.join(sources, F.col("source").eqNullSafe(F.col("_name")))
              .select("_name", "_rest", "_size", "_draw", _order().alias("_rank")).withColumn("_bin", _bin(F.col("_rank"))))
    before = Window.partitionBy("_name").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (ranked.where("_bin IS NOT NULL").groupBy("_name", "_rest", "_bin").agg(F.sum("_size").alias("words"))
            .withColumn("filled", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .where("filled < _rest AND filled + words >= _rest").select("_name", F.col("_bin").alias("_cut"), "filled"))
    # Only the documents of the bin in which the target is reached are sorted.
    border = ranked.alias("r").join(cuts.alias("c"), F.col("r._name").eqNullSafe(F.col("c._name")) & (
        F.col("_bin") == F.col("_cut"))).select("r._name", "_cut", "filled", "_rest", "_size", "_rank", "_draw")
    running = F.col("filled") + F.sum("_size").over(Window.partitionBy("_name").orderBy("_rank"))
    fits = F.col("running") <= F.col("_rest")
    limits = border.withColumn("running", running).groupBy("_name").agg(
        F.first("_cut").alias("_cut"), F.min(F.when(~fits, F.col("_rank"))).alias("_limit"),
        (F.first("_rest") - F.coalesce(F.max(F.when(fits, F.col("running"))), F.first("filled"))).alias("_gap"))
    nothing = F.array().cast("array<double>")
    limits = stored(sources.join(limits.withColumnRenamed("_name", "_limited"),
                                 F.col("_name").eqNullSafe(F.col("_limited")), "left")
                    .drop("_limited").withColumn("_closing", nothing), "mix-limits")

    # Each round adds the document that fills a source's gap best. Large sources need one, small ones some.
    open_gap = F.col("_gap") > CLOSE * F.col("target")
    for _ in range(CLOSING_ROUNDS):
        left = (sized.join(limits.where(open_gap), F.col("source").eqNullSafe(F.col("_name"))).withColumn("_rank", _order())
                .where(F.col("_rank").isNotNull() & ~_within() & ~F.array_contains("_closing", F.col("_draw"))))
        miss = F.abs(F.col("_gap") - F.col("_size"))
        best = left.where(miss < F.col("_gap")).groupBy(F.col("_name").alias("_closed")).agg(
            F.min(F.struct(miss.alias("miss"), "_draw", "_size")).alias("_best"))
        best = stored(best, "mix-closing")
        if best.isEmpty():
            break
        limits = stored(limits.join(best, F.col("_name").eqNullSafe(F.col("_closed")), "left").withColumns({
            "_gap": F.col("_gap") - F.coalesce("_best._size", F.lit(0)),
            "_closing": F.concat("_closing", F.when(F.col("_best").isNotNull(), F.array("_best._draw")).otherwise(nothing)),
        }).drop("_closed", "_best"), "mix-limits")
    return limits


def _within() -> Column:
    """Whether a document's rank comes before the limit of its source."""
    position = _bin(F.col("_rank"))
    in_cut = F.col("_limit").isNull() | (F.col("_rank") < F.col("_limit"))
    return F.when(F.col("_cut").isNull(), False).when(position == F.col("_cut"), in_cut).otherwise(
        position < F.col("_cut"))


def _with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    extra = F.col("_rank").isNotNull() & (_within() | F.array_contains("_closing", F.col("_draw")))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_name"))).withColumn("_rank", _order())
            .withColumn("_copies", F.col("_whole") + F.when(extra, 1).otherwise(0)))


def copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
           seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size`` and ``target`` of the
    document's source, ``taken`` (words, all copies together) and ``copies``.
    Random numbers come from ``doc_id``, text and ``seed``, so reruns agree.
    Rows that repeat a document are taken equally often. An empty or null text
    has size 0; a null ``source`` is a source of its own.
    """
    sized = checkpointed(_size(docs.select("doc_id", "source", "text"), seed).drop("text"))
    plan = _plan(sized, weights, max_copies)
    return _with_copies(sized, plan).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("_copies") * F.col("_size")).alias("taken"), F.col("_copies").alias("copies"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as often as :func:`copies` says, with all its columns."""
    sized = checkpointed(_size(docs.select("doc_id", "source", "text"), seed).drop("text"))
    plan = _plan(sized, weights, max_copies)
    # The row travels as one value, so its columns may have any names.
    rows = _size(docs.select(F.struct("*").alias("_row"), "doc_id", "source", "text"), seed)
    repeated = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    return _with_copies(rows, plan).where("_copies > 0").select("_row", repeated.alias("_copy")).select("_row.*")
