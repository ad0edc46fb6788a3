"""Mix the sources of a corpus to target weights for one training run.

Small sources are raised by temperature: each source's token share is taken to
a common exponent below one.  The exponent is searched so that the mix is as
even as asked for, but no source is repeated too often.  The weights become
whole epochs of each source plus a part of one more.  An epoch is a
permutation of blocks of documents; the part ends where its tokens are used up.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patfold.session import checkpoint

#: Plans of so many sources are broadcast (about 100 bytes each), so that no source's documents meet in one task.
#: Beyond it, sources are joined by Spark's own choice.
BROADCAST_SOURCES = 1_000_000

#: Exponents tried in one pass over the source totals while the search narrows down.
_TRIED = 15


def mix_sources(
    docs: DataFrame, keep: list[str], evenness: float = 0.95, max_repeats: float = 4.0,
    budget_tokens: int | None = None, block_docs: int = 10_000, seed: int = 0,
) -> DataFrame:
    """Documents of the mix, once for each epoch that they are in.

    Returns ``row`` (the ``keep`` columns), ``n_tokens``, ``epoch``, and
    ``block_order`` and ``doc_order``, by which a reader sorts an epoch.
    Tokens are words between white space.  ``evenness`` is the target entropy of
    the weights as a share of its maximum.  ``max_repeats`` bounds how much
    more often one source may be repeated than another.  Without
    ``budget_tokens`` the mix is the smallest that holds every document.
    Documents without a source form a source of their own; those without words
    are in every whole epoch of their source.
    """
    text = F.trim(F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x09-\x0D]", " "))
    n_tokens = F.when(text == "", 0).otherwise(F.size(F.split(text, " +"))).cast("long")
    source = F.col("source").cast("string")
    lengths = checkpoint(docs.select(source.alias("source"), "doc_id", n_tokens.alias("n_tokens")))
    totals = checkpoint(lengths.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_docs")))
    small = F.broadcast if totals.count() <= BROADCAST_SOURCES else lambda table: table
    plan = _plan_epochs(totals, source_exponent(totals, evenness, max_repeats), budget_tokens, block_docs)
    cuts = _cut_last_epoch(lengths, plan, seed, small).select(F.col("source").alias("of_source"), "whole", "n_blocks", "cut")

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), source.alias("source"), "doc_id", n_tokens.alias("n_tokens"))
    dealt = rows.join(small(cuts), F.col("source").eqNullSafe(F.col("of_source")))
    last = _order(F.col("whole"), seed)
    epochs = F.col("whole") + F.when(F.struct(*last) <= F.col("cut"), 1).otherwise(0)
    copies = dealt.withColumn("epochs", epochs).where("epochs > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("epochs") - 1)))
    block_order, doc_order = _order(F.col("epoch"), seed)
    return copies.select("row", "n_tokens", "epoch", block_order.alias("block_order"), doc_order.alias("doc_order"))


def source_exponent(totals: DataFrame, evenness: float, max_repeats: float) -> float:
    """The largest exponent up to 1 that meets ``evenness``, or the least that keeps to ``max_repeats``.

    ``totals`` holds the ``tokens`` of each source.  The source totals stay in
    Spark; each pass returns the entropy for a few exponents at once.
    """
    sized = totals.where("tokens > 0")
    n, total, least, most = sized.agg(F.count("*"), F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if n < 2 or least == most:
        return 1.0
    low, high = max(0.0, 1 - log(max_repeats) / log(most / least)), 1.0
    while high - low > 1e-6:
        tried = [low + (high - low) * k / (_TRIED + 1) for k in range(_TRIED + 2)]
        share = F.col("tokens") / F.lit(float(total))
        sums = [f(F.pow(share, F.lit(a))) for a in tried for f in (F.sum, lambda x: F.sum(x * F.log(share)))]
        found = sized.agg(*(x.alias(str(k)) for k, x in enumerate(sums))).first()
        entropy = [log(found[2 * k]) - a * found[2 * k + 1] / found[2 * k] for k, a in enumerate(tried)]
        even = [k for k, h in enumerate(entropy) if h >= evenness * log(n)]
        if not even:
            return low
        low, high = tried[even[-1]], tried[min(even[-1] + 1, _TRIED + 1)]
    return low


def _plan_epochs(totals: DataFrame, exponent: float, budget_tokens: int | None, block_docs: int) -> DataFrame:
    """Whole epochs, tokens of the last one, and the number of blocks of each source."""
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    repeats = F.col("weight") / F.greatest("tokens", F.lit(1))
    weighted = totals.withColumn("weight", F.when(F.col("tokens") > 0, weight).otherwise(0.0)).withColumn("repeats", repeats)
    sized = weighted.where("tokens > 0").agg(F.sum("weight").alias("all"), F.min("repeats").alias("least")).first()
    scale = budget_tokens / sized["all"] if budget_tokens is not None and sized["all"] else 1 / (sized["least"] or 1.0)
    epochs = F.when(F.col("tokens") > 0, F.round(F.col("repeats") * scale, 9)).otherwise(1.0)
    whole = F.floor(epochs)
    return weighted.select(
        "source", whole.alias("whole"), F.round((epochs - whole) * F.col("tokens")).cast("long").alias("left"),
        F.ceil(F.col("n_docs") / block_docs).alias("n_blocks"),
    )


def _order(epoch, seed: int):
    """Where an epoch puts the block of a document, and the document in it."""
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("n_blocks"))
    return F.xxhash64(F.lit(seed), epoch, "source", block), F.xxhash64(F.lit(seed), epoch, "doc_id")


def _cut_last_epoch(lengths: DataFrame, plan: DataFrame, seed: int, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``cut``: the place of the last document that the started epoch of each source has tokens for.

    Running totals go over blocks first, and then over the documents of the one block that the cut falls in.
    """
    started = plan.where("left > 0").select(F.col("source").alias("of_source"), "whole", "left", "n_blocks")
    block_order, doc_order = _order(F.col("whole"), seed)
    placed = lengths.join(small(started), F.col("source").eqNullSafe(F.col("of_source"))).select(
        "source", "left", "n_tokens", block_order.alias("block_order"), doc_order.alias("doc_order")
    )
    by_block = Window.partitionBy("source").orderBy("block_order")
    blocks = placed.groupBy("source", "left", "block_order").agg(F.sum("n_tokens").alias("tokens"))
    reached = blocks.withColumn("before", F.sum("tokens").over(by_block) - F.col("tokens")).where("before < left")
    last_block = reached.groupBy("source").agg(F.max_by(F.struct("block_order", "before"), "block_order").alias("last"))
    last_block = last_block.select(F.col("source").alias("of_source"), "last.*").withColumnRenamed("block_order", "last_block")
    inside = placed.join(small(last_block), F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block_order") == F.col("last_block")))
    so_far = F.col("before") + F.sum("n_tokens").over(Window.partitionBy("source").orderBy("doc_order"))
    cuts = (
        inside.withColumn("so_far", so_far).where("so_far <= left")
        .groupBy("source").agg(F.max(F.struct("block_order", "doc_order")).alias("cut"))
    )
    bounds = last_block.join(cuts, F.col("of_source").eqNullSafe(F.col("source")), "left").select(
        F.col("of_source").alias("cut_source"),
        F.coalesce("cut", F.struct(F.col("last_block").alias("block_order"), F.lit(-(2**63)).alias("doc_order"))).alias("cut"),
    )
    return plan.join(bounds, F.col("source").eqNullSafe(F.col("cut_source")), "left")
