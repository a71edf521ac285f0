"""Quality rules judged per host and joined back to the documents.

A text that breaks a hard rule goes. For soft rules (many symbols, many repeated
lines, odd word lengths) two things are weighed together: how far the text is
past the limit, and how its host's odds of breaking the rule compare with those
of the whole corpus. So a clear breach counts at any host, and a slight one only
at a host known for it; a clean record excuses nothing. A host's share of breaking texts is shrunk
towards the share of all hosts by a beta prior fitted to the hosts themselves,
so a host with few texts is not condemned by one.

From these shares each host gets a verdict that is joined back to its texts. A
host is barred, with all its texts, if nearly all of them surely break a soft
rule. It is watched if it breaks some rule more often than hosts do on the whole.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import keep
from .text_stats import COUNTS, counted, text_counts

# How many times its limit a text reaches; over 1 breaks the rule.
SOFT_RULES = {
    "symbols": "n_symbols / (0.1D * greatest(n_words, 1))",
    "repeated_lines": "if(n_dup_lines >= 3, n_repeat_words / (0.3D * greatest(n_words, 1)), 0D)",
    "word_length": "greatest(3D * n_words / greatest(word_chars, 1), word_chars / (12D * greatest(n_words, 1)))",
}


def host_shares(rows: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """Each host's shrunken share of texts that break each 0/1 rule column: host, rule, texts, share, deviation, mean.

    The deviation is that of the share's beta distribution once the host's texts are counted.

    The prior beta(a, b) of a rule has the mean of all texts and the spread of
    the hosts' shares beyond what chance gives (method of moments). If the
    hosts differ no more than by chance, all get the common share. The prior
    weighs as much as one text at least, so no host is certain to break a rule
    that others keep.
    """
    hosts = rows.groupBy("host").agg(F.count("*").alias("texts"), *(F.sum(r).alias(r) for r in rules))
    each = hosts.unpivot(["host", "texts"], list(rules), "rule", "broken")
    off = F.pow(F.col("broken") / F.col("texts") - F.col("mean"), 2)
    common = each.groupBy("rule").agg((F.sum("broken") / F.sum("texts")).alias("mean"))
    spread = each.join(F.broadcast(common), "rule").groupBy("rule", "mean").agg(
        (F.sum(F.col("texts") * off) / F.sum("texts")).alias("variance"),
        (F.count("*") / F.sum("texts")).alias("by_chance"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.greatest(F.col("variance") - chance * F.col("by_chance"), chance * F.lit(1e-9))
    prior = spread.select("rule", "mean", F.when(chance > 0, F.greatest(chance / beyond - 1, F.lit(1.0))).otherwise(1.0).alias("weight"))
    share = (F.col("broken") + F.col("mean") * F.col("weight")) / (F.col("texts") + F.col("weight"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("texts") + F.col("weight") + 1))
    return (
        each.join(F.broadcast(prior), "rule").withColumn("share", share).withColumn("deviation", deviation)
        .select("host", "rule", "texts", "share", "deviation", "mean")
    )


def judge_by_host(docs: DataFrame, host: str = "source", least_words: int = 50, most_repeats: float = 0.5,
                  clear: float = 2.0, barred_share: float = 0.9, soft_rules: dict[str, str] = SOFT_RULES) -> DataFrame:
    """Word counts, hard-rule failure and verdict of every document.

    Returns doc_id, host, the counts of `text_counts`, base_failed, soft_failed,
    host_verdict (barred, watched or sound) and kept. A document is dropped if it has fewer than `least_words` words or
    more than `most_repeats` of them in repeated 3-word windows, or if it breaks
    a soft rule and reaches `clear` times the limit, multiplied by the host's odds
    of a breach over those of all texts if they are higher. It also goes if its host
    is barred: the share of texts that break any soft rule is over `barred_share` by
    two deviations. A null text counts as empty. A null host is a host of its own.
    Repeated rows are judged one by one.
    """
    longs = ", ".join(f"{c} long" for c in COUNTS)
    taken = docs.select("doc_id", F.col(host).cast("string").alias("host"), F.col("text").cast("binary").alias("text"))
    rows = keep(
        taken.mapInArrow(counted(text_counts), f"doc_id {taken.schema['doc_id'].dataType.simpleString()}, host string, {longs}")
        .withColumn("base_failed", (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeats * F.col("n_words")))
        .withColumns({r: F.expr(rule) for r, rule in soft_rules.items()})
    )
    named = {"_null": F.col("host").isNull(), "_host": F.coalesce("host", F.lit(""))}
    breaks = [(F.col(r) > 1).cast("int").alias(r) for r in soft_rules]
    broken = rows.select("host", *breaks, F.greatest(F.lit(0), F.lit(0), *breaks).alias("_any"))
    odds = F.try_divide(F.col("share") * (1 - F.col("mean")), F.col("mean") * (1 - F.col("share")))
    records = (
        host_shares(broken, (*soft_rules, "_any")).withColumn("odds", F.greatest(odds, F.lit(1.0)))
        .groupBy("host").agg(
            *(F.max(F.when(F.col("rule") == r, F.col("odds"))).alias(f"_{r}") for r in soft_rules),
            F.when(F.bool_or((F.col("rule") == "_any") & (F.col("share") - 2 * F.col("deviation") > barred_share)), "barred")
            .when(F.max("odds") > 1, "watched").otherwise("sound").alias("host_verdict"))
        .withColumns(named).drop("host")
    )
    failed = reduce(or_, ((F.col(r) > 1) & (F.col(r) * F.col(f"_{r}") >= clear) for r in soft_rules), F.lit(False))
    return (
        rows.withColumns(named).join(records, ["_null", "_host"], "left")
        .withColumn("soft_failed", F.coalesce(failed, F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("soft_failed") & (F.col("host_verdict") != "barred"))
        .select("doc_id", "host", *COUNTS, "base_failed", "soft_failed", "host_verdict", "kept")
    )


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by the hard rules, and by the soft rules and verdict of its source."""
    judged = judge_by_host(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "host", "soft_failed", "host_verdict")
