"""Input validation rules, with a common error schema for all sources."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    to_json,
)

from glovework.functions.numbers import is_invalid_number
from glovework.functions.text import is_non_empty

VALIDATION_ERROR_COLUMNS = ("record", "reason", "field", "value")


class DataValidationError(ValueError):
    """Raised when a job's input fails validation in strict mode."""


class ValidationRule(NamedTuple):
    """A row-level check: `broken` is true on a violation, and `field` names the column whose value is reported."""

    reason: str
    broken: Column
    field: str | None = None


class ValidationResult(NamedTuple):
    """The usable rows of an input and its validation errors."""

    rows: DataFrame
    faults: DataFrame


def required(field: str) -> ValidationRule:
    """Build a rule requiring `field` to be non-null."""
    return ValidationRule("missing value", isnull(field), field)


def numeric_rule(field: str) -> ValidationRule:
    """Build a rule requiring `field` to be blank or numeric."""
    return ValidationRule("unreadable number", is_invalid_number(field), field)


def parseable_rule(field: str, parsed: Column, type_name: str) -> ValidationRule:
    """Build a rule requiring `field` to be blank or have a non-null `parsed` value."""
    return ValidationRule(
        f"unreadable {type_name}", is_non_empty(field) & parsed.isNull(), field
    )


def find_rule_violations(
    df: DataFrame, keys: Sequence[str], rules: Sequence[ValidationRule]
) -> DataFrame:
    """Return one row per input row and violated rule, with the row's `keys`, `reason`, `field` and `value`."""

    def build_rule_result(rule: ValidationRule) -> Column:
        value = col(rule.field) if rule.field else lit(None)
        return struct(
            rule.broken.alias("broken"),
            lit(rule.reason).alias("reason"),
            lit(rule.field).cast("string").alias("field"),
            value.cast("string").alias("value"),
        )

    rule_results = df.filter(_violates_any_rule(rules)).select(
        *keys, inline(array(*map(build_rule_result, rules)))
    )
    return rule_results.filter("broken").drop("broken")


def find_validation_errors(
    df: DataFrame, keys: Sequence[str], rules: Sequence[ValidationRule]
) -> DataFrame:
    """Return rule violations in the quarantine table schema, where `record` holds the row's `keys` as JSON."""
    return find_rule_violations(df, keys, rules).select(
        _record_key_json(keys), "reason", "field", "value"
    )


def split_by_rules(
    df: DataFrame, keys: Sequence[str], rules: Sequence[ValidationRule]
) -> ValidationResult:
    """Split `df` into rows that pass every rule and validation errors for the rest."""
    return ValidationResult(
        df.filter(~_violates_any_rule(rules)), find_validation_errors(df, keys, rules)
    )


def split_by_reason(
    df: DataFrame, keys: Sequence[str], reason: Column
) -> ValidationResult:
    """Split `df` into rows whose `reason` is null and row-level validation errors for the rest."""
    null_string = lit(None).cast("string")
    errors = df.filter(reason.isNotNull()).select(
        _record_key_json(keys),
        reason.alias("reason"),
        null_string.alias("field"),
        null_string.alias("value"),
    )
    return ValidationResult(df.filter(reason.isNull()), errors)


def union_errors(*error_dfs: DataFrame) -> DataFrame:
    """Union the validation errors from multiple steps."""
    return reduce(DataFrame.unionByName, error_dfs)


def raise_on_errors(errors: DataFrame, dataset_name: str) -> None:
    """Raise `DataValidationError` with one example if `errors` is not empty."""
    example = errors.first()
    if example is not None:
        raise DataValidationError(
            f"{dataset_name} has faults, such as {example.asDict()}"
        )


def _violates_any_rule(rules: Sequence[ValidationRule]) -> Column:
    return coalesce(reduce(operator.or_, [rule.broken for rule in rules]), lit(False))


def _record_key_json(keys: Sequence[str]) -> Column:
    return to_json(
        struct(*keys), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    ).alias("record")
