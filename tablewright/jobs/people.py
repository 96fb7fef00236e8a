"""Entity resolution for the people in an export, with match rules stored alongside the result.

The rules are persisted as a table so that they can be reviewed, approved and reused for later
exports that have no labelled pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.output import RunOutput
from tablewright.learning.resolution import Rule, resolve_people


def write_people(raw: DataFrame, rules: Sequence[Rule], output: RunOutput) -> DataFrame:
    """Overwrite the ``match_rules`` and ``people`` tables, and return ``people``."""
    rule_rows = [(rule_no, list(rule)) for rule_no, rule in enumerate(rules, start=1)]
    rules_df = output.spark.createDataFrame(
        rule_rows, "rule_no int, equal_keys array<string>"
    )
    output.replace("match_rules", rules_df)
    return output.replace("people", resolve_people(raw, rules))


def read_rules(spark: SparkSession, folder: str) -> list[Rule]:
    """Collect the small set of match rules that ``write_people`` saved to an output folder."""
    rules_df = spark.read.parquet(f"{folder}/match_rules").orderBy("rule_no")
    return [tuple(rule.equal_keys) for rule in rules_df.collect()]
