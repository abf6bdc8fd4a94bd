"""Mixing documents to target shares of several attributes at once.

Token counts per combination of attribute values are raked (iterative
proportional fitting) until every attribute's totals meet their targets.  The
raked share of a combination is the probability with which its documents are
drawn, so the sample meets all targets in expectation and no document repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.text_arrays import quoted
from hirelens.session import cut_lineage

OTHER = "(none)"
ATTRIBUTES = ["source", "lang", "topic"]


def register() -> Column:
    """A topic for texts without one: the kind of writing, told from layout and length."""
    size = F.length(F.coalesce("text", F.lit("")))
    return (F.when(F.contains(F.col("text"), F.lit(" | ")), "table").when(size < 1000, "note")
            .when(size < 4000, "article").otherwise("long read"))


def flattened_shares(cells: DataFrame, attribute: str, power: float) -> Column:
    """Target share of each value: its share of all tokens raised to ``power``, scaled to add up to one."""
    own = F.sum("tokens").over(Window.partitionBy(attribute))
    values = F.pow(own, F.lit(power)) * F.col("tokens") / own
    return F.pow(own, F.lit(power)) / F.sum(values).over(Window.partitionBy())


def rake(
    cells: DataFrame, attributes: list[str], budget_share: float, targets: dict[str, dict[str, float]] | None = None,
    power: float = 0.7, tolerance: float = 1e-4, max_rounds: int = 400,
) -> DataFrame:
    """``cells`` (attributes, tokens) with ``probability``, the part of each cell's tokens to draw, and each attribute's target.

    ``targets`` gives the wanted share of an attribute's values; values it
    leaves out get none.  An attribute without targets gets its own shares
    flattened by ``power``.  No probability exceeds one: where a value has too
    few tokens for its target, all of them may be drawn and the target stays
    unmet; ``met_targets`` tells.  Rounds end once one moves less than
    ``tolerance`` of the tokens to draw.
    """
    total = F.sum("tokens").over(Window.partitionBy())
    # There is one row for each combination of values, so one partition holds them all and no round needs a shuffle.
    table = cells.coalesce(1).withColumn("budget", total * F.lit(budget_share))
    for a in attributes:
        wanted = (targets or {}).get(a)
        if wanted is None:
            share = flattened_shares(table, a, power)
        else:
            share = F.lit(0.0)
            for value, part in wanted.items():
                share = F.when(F.col(a) == value, F.lit(float(part) / sum(wanted.values()))).otherwise(share)
        table = table.withColumn(f"target_{a}", share * F.col("budget"))
    table = table.withColumn("probability", F.lit(float(budget_share)))
    for _ in range(0, max_rounds, 8):
        table = table.coalesce(1)
        for _ in range(8):
            table = table.withColumn("before", F.col("probability"))
            for a in attributes:
                drawn = F.sum(F.col("probability") * F.col("tokens")).over(Window.partitionBy(a))
                scaled = F.col("probability") * F.when(drawn > 0, F.col(f"target_{a}") / drawn).otherwise(0.0)
                table = table.withColumn("probability", F.least(scaled, F.lit(1.0)))
        table = cut_lineage(table, "raked")
        moved = F.sum(F.abs(F.col("probability") - F.col("before")) * F.col("tokens")) / F.max("budget")
        if (table.agg(moved).first()[0] or 0.0) < tolerance:
            break
    return table.drop("before", "budget")


def met_targets(raked: DataFrame, attributes: list[str]) -> DataFrame:
    """(attribute, value, target, drawn): tokens wanted and expected of every attribute value of a table from ``rake``."""
    values = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"), F.col(f"target_{a}").alias("target")) for a in attributes]))
    return raked.select(values.alias("v"), (F.col("probability") * F.col("tokens")).alias("drawn")).groupBy(
        "v.attribute", "v.value").agg(F.max("v.target").alias("target"), F.sum("drawn").alias("drawn"))


def mix(
    docs: DataFrame, topic: Column | None = None, budget_share: float = 0.7,
    targets: dict[str, dict[str, float]] | None = None, power: float = 0.7, seed: int = 17, into: str = "mix",
) -> DataFrame:
    """``docs`` with the column ``into``: struct (source, lang, topic, tokens, probability, selected).

    Tokens are estimated from the UTF-8 length.  A null source, language or
    topic counts as a value of its own.  A document is selected if a hash of
    its id lies below its probability, so the draw can be repeated; rows
    without id are drawn by their text, and repeated rows share their fate.  A
    null or empty text weighs one token.  ``into`` replaces an input column of
    that name.
    """
    topic = register() if topic is None else topic
    value = lambda c: F.coalesce(c.cast("string"), F.lit(OTHER))
    found = F.struct(
        value(F.col("source")).alias("source"), value(F.col("lang")).alias("lang"), value(topic).alias("topic"),
        F.greatest(F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4), F.lit(1)).alias("tokens"))
    keys = [f"{into}.{a}" for a in ATTRIBUTES]
    weighed = docs.withColumn(into, found)
    cells = weighed.groupBy(*[F.col(k) for k in keys]).agg(F.sum(f"{into}.tokens").alias("tokens"))
    raked = rake(cells, ATTRIBUTES, budget_share, targets, power)
    cell = F.struct(*[F.col(a) for a in ATTRIBUTES])
    raked = raked.select(cell.alias("__cell"), F.col("probability").alias("__probability"))
    seeded = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    draw = F.pmod(seeded, F.lit(1 << 40)) / F.lit(float(1 << 40))
    joined = weighed.join(raked, F.struct(*[F.col(k) for k in keys]) == F.col("__cell"))
    return joined.withColumn(into, F.struct(f"{into}.*", F.col("__probability").alias("probability"),
                                             (draw < F.col("__probability")).alias("selected"))).drop("__cell", "__probability")


def draw(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``mix`` selects, with their own columns as they were."""
    own = "mix"
    while own in {c.lower() for c in docs.columns}:
        own = f"_{own}"
    return mix(docs, **options, into=own).where(f"{own}.selected").select(*[quoted(c) for c in docs.columns])
