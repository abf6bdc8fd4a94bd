"""Rule-based quality filtering with a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule, so a policy (a named set of rules) is a mask,
a new policy needs no new pass over the texts, and the effect of dropping a
rule is a count over failure masks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from hirelens.llm.measures import MEASURES, measure
from hirelens.llm.text_arrays import TextBlock, append_columns

# A rule's place in this list is its bit; new rules go to the end.
RULES: list[tuple[str, str]] = [
    ("too_few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "100 * n_symbols > 20 * n_words"),
    ("duplicate_lines", "n_dup_lines >= 3 and 100 * n_dup_lines > 30 * n_lines"),
    ("shouting", "100 * n_upper > 50 * n_letters"),
    ("few_letters", "100 * n_letters < 50 * word_chars"),
    ("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
]
BASE_RULES = ("too_few_words", "repeated_windows")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "standard": tuple(name for name, _ in RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    places = {name: i for i, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in set(rules))


def _kernel(block: TextBlock) -> list:
    found = measure(block)
    return [found[name] for name in MEASURES]


def ledger(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column for each measurement and ``failed_rules``, the failure bits.

    A null text counts as empty and fails only the rule on few words.  Repeated
    rows are judged one by one.  Ledger columns replace input columns of the
    same name; ``keep`` names the input columns to return.
    """
    measured = append_columns(docs, text, [StructField(m, LongType()) for m in MEASURES], _kernel, keep)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, rule) in enumerate(RULES)]
    return measured.withColumn("failed_rules", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: str = "standard") -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger_rows: DataFrame, policy: str = "standard") -> DataFrame:
    """(rule, n_failed, n_only): documents that break each rule, and those that only this rule rejects.

    The rows are first counted by failure mask, of which there are few.
    """
    chosen = mask(POLICIES[policy])
    counts = ledger_rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(chosen)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask((name,))).cast("long").alias("bit"))
                      for name in POLICIES[policy]])
    by_rule = counts.select("bits", "n", F.inline(rules))
    return by_rule.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"),
    )


def keep_passing(docs: DataFrame, policy: str = "standard", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with their own columns only."""
    names = docs.columns
    own = [f"own_{i}" for i in range(len(names))]
    judged = ledger(docs.toDF(*own), own[names.index(text)])
    return judged.where(passes(policy)).select(*own).toDF(*names)
