"""Row rules given as data: names and conditions, all judged in one pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions.text import amount_or_null, date_or_null, timestamp_or_null

#: A rule's name and what must be true of a row, as a column or SQL text.
Rules = Mapping[str, Column | str]


def claim_rules() -> dict[str, Column | str]:
    """What claims of the silver layer are expected to hold: an id, an amount, and values that can be cast."""
    return {
        "claim_id_present": "claim_id <> ''",
        "claim_amount_present": "claim_amount <> ''",
        "service_date_valid": F.col("service_date").isNull() | date_or_null("service_date").isNotNull(),
        "claim_amount_valid": F.col("claim_amount").isNull() | amount_or_null("claim_amount").isNotNull(),
        "loaded_at_valid": F.col("loaded_at").isNull() | timestamp_or_null("loaded_at").isNotNull(),
    }


def with_broken_rules(rows: DataFrame, rules: Rules, name: str = "broken_rules") -> DataFrame:
    """Add the names of the rules that each row breaks.  A condition that is unknown counts as broken."""
    judged = [
        F.when(~F.coalesce(F.expr(rule) if isinstance(rule, str) else rule, F.lit(False)), F.lit(label))
        for label, rule in sorted(rules.items())
    ]
    return rows.withColumn(name, F.array_compact(F.array(*judged)) if judged else F.array().cast("array<string>"))


def rule_counts(judged: DataFrame, rules: Rules, by: list[str], name: str = "broken_rules") -> DataFrame:
    """Per group and rule: rows ``checked``, ``broken``, ``broken_alone`` (no other rule), and the group's ``accepted`` rows."""
    broken = F.col(name)
    per_rule = [
        F.struct(
            F.lit(label).alias("rule"),
            F.count_if(F.array_contains(broken, label)).alias("broken"),
            F.count_if(broken == F.array(F.lit(label))).alias("broken_alone"),
        )
        for label in rules
    ]
    counts = judged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(F.size(broken) == 0).alias("accepted"), F.array(*per_rule).alias("rules")
    )
    return counts.select(*by, "checked", "accepted", F.explode("rules").alias("r")).select(
        *by, "r.rule", "checked", "r.broken", "r.broken_alone", "accepted"
    )
