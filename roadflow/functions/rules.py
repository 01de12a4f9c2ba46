"""Evaluation of named data-quality rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of rules whose failure condition is true. Null is a pass."""
    names = [
        F.when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    ]
    return F.array_remove(F.array(*names), "")


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose failure condition is true, or null if all pass."""
    return F.coalesce(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
