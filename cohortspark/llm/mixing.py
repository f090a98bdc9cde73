"""Sampling of documents so that sources, languages and topics reach target shares of the tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cohortspark.session import ensure_checkpoint_dir

MARGINS = ("source", "lang", "topic")


def topic_of(text: str = "text") -> Column:
    """A rough topic from the form of the text: licence, table, contact or prose."""
    lower = F.lower(text)
    return (F.when(lower.rlike("licen[sc]e|copyright"), "licence").when(F.col(text).contains(" | "), "table")
            .when(F.col(text).contains("@"), "contact").otherwise("prose"))


def tokens_of(text: str = "text") -> Column:
    """Words of a text; at least 1, so that empty documents have a weight."""
    return F.greatest(F.lit(1), F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))).cast("double")


def _reachable(shares: DataFrame) -> DataFrame:
    """Replace ``share`` of each value by what it can get: no more than its ``cap``, with the rest going to the others in proportion."""
    scale = 1.0
    while True:
        whole = F.col("cap") <= F.col("share") * scale
        row = shares.agg(F.sum(F.when(whole, F.col("cap")).otherwise(0.0)).alias("whole"), F.sum(F.when(whole, 0.0).otherwise(F.col("share"))).alias("rest")).first()
        if not row.rest or (1 - row.whole) / row.rest <= scale * (1 + 1e-9):
            return shares.withColumn("share", F.least("cap", F.col("share") * scale))
        scale = (1 - row.whole) / row.rest


def calibrated_weights(cells: DataFrame, flatten: float = 0.9, rounds: int = 8, targets: dict[str, DataFrame] | None = None, budget: float | None = None) -> DataFrame:
    """Rake the tokens of every cell (source, lang, topic, tokens) until each margin has its target share.

    ``targets`` may hold, for a margin, a DataFrame (its name, share); by default a value's share is its tokens to the power
    of ``flatten``, so small values gain.  Values without a target get no weight.  Adds ``weight``, a share of the whole.
    With a ``budget`` of tokens no cell weighs more than the tokens it has: values and cells too small for their
    share are taken whole, and the others are raked to fill the budget.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    cells = cells.withColumn("_cap", F.col("tokens") / budget if budget else F.lit(float("inf"))).checkpoint()
    for name in MARGINS:
        share = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(flatten)).alias("share"), F.sum("_cap").alias("cap"))
        if targets and name in targets:
            wanted = targets[name].groupBy(F.col(name).alias("_value")).agg(F.sum("share").alias("share"))
            share = share.drop("share").join(wanted, F.col(name).eqNullSafe(F.col("_value"))).drop("_value")
        total = (targets[name] if targets and name in targets else share).agg(F.sum("share").alias("_total"))
        share = share.join(F.broadcast(total)).select(F.col(name).alias("_value"), (F.col("share") / F.col("_total")).alias("share"), "cap").checkpoint()
        share = (_reachable(share) if budget else share).select("_value", F.col("share").alias(f"_{name}"))
        cells = cells.join(share, F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value").fillna(0.0, [f"_{name}"])
    cells = cells.withColumn("weight", F.least("tokens", "_cap")).checkpoint()
    room = F.col("weight") < F.col("_cap")
    for _ in range(rounds):
        for name in MARGINS:
            margin = Window.partitionBy(name)
            now, target = F.sum("weight").over(margin), F.col(f"_{name}")
            free = F.nullif(F.sum(F.when(room, F.col("weight")).otherwise(0.0)).over(margin), F.lit(0.0))
            more = F.coalesce(F.col("weight") * (target - now + free) / free, F.col("weight"))
            cells = cells.withColumn("weight", F.when(now <= 0, 0.0).when(target <= now, F.col("weight") * target / now).when(room, F.least("_cap", more)).otherwise(F.col("_cap")))
        cells = cells.checkpoint()
    return cells.drop("_cap", *[f"_{name}" for name in MARGINS])


def mix_sources(docs: DataFrame, flatten: float = 0.9, rounds: int = 8, targets: dict[str, DataFrame] | None = None, seed: int = 17, budget: float | None = None) -> DataFrame:
    """Draw documents so that the kept tokens fill ``budget`` at the target shares in expectation; adds ``probability``.

    The budget is a number of tokens, by default 60 % of those in ``docs``.  A document's probability is its cell's part of
    the budget over its cell's tokens.  Cells with too few tokens for their share are kept whole and do not
    limit the others.  The draw hashes ``doc_id`` and text, so it is repeatable, and equal rows share their
    fate.  Nulls in source or language form a value of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [name for name in docs.columns if name != "probability"]
    values = [F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"), topic_of().alias("topic")]
    cells = docs.select(*values, tokens_of().alias("tokens")).groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).checkpoint()
    budget = budget or 0.6 * (cells.agg(F.sum("tokens")).first()[0] or 1.0)
    cells = calibrated_weights(cells, flatten, rounds, targets, budget)
    rates = cells.select(*[F.col(name).alias(f"_{name}") for name in MARGINS], F.least(F.lit(1.0), F.col("weight") * budget / F.col("tokens")).alias("probability"))
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    out = docs.select(*names, *[value.alias(f"_{name}") for value, name in zip(values, MARGINS)])
    return out.join(rates, [f"_{name}" for name in MARGINS]).where(drawn < F.col("probability")).select(*names, "probability")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents drawn for a mixture in which small sources, languages and topics weigh more."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "source", "lang", "probability")
