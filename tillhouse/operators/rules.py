"""Row-level validation rules, used as filters and as constraints that Parquet cannot enforce."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently
from tillhouse.functions.text import sql_literal
from tillhouse.operators.joins import within_bounds

PRIMARY_KEY = "primary_key"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition. As with a CHECK constraint, false is a violation but null is not."""

    name: str
    condition: str

    @property
    def broken_sql(self) -> str:
        return f"(({self.condition}) IS FALSE)"


class ConstraintViolation(ValueError):
    """Raised when rows violate constraints. ``violations`` has the failing row count per rule."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        self.violations = dict(violations)
        summary = ", ".join(
            f"{rule} ({count} rows)" for rule, count in violations.items()
        )
        super().__init__(f"Constraints violated: {summary}")


@dataclass(frozen=True)
class Constraints:
    """A table's constraints: a unique ``key`` and row-level ``rules``."""

    key: str
    rules: tuple[Rule, ...] = ()

    def count(
        self, df: DataFrame, stored: DataFrame | None = None
    ) -> tuple[int, dict[str, int]]:
        """Return the total row count and the failing row count for each violated constraint.

        A row violates ``primary_key`` if its non-null key is duplicated or already in ``stored``.
        """

        def count_key_violations() -> int:
            keys = df.selectExpr(self.key, "true AS is_new")
            if stored is not None:
                stored_in_range = within_bounds(stored, df, [self.key])
                keys = keys.union(stored_in_range.selectExpr(self.key, "false"))
            duplicate_count = F.expr("IF(count(*) > 1, count_if(is_new), 0) AS n")
            by_key = keys.dropna().groupBy(self.key).agg(duplicate_count)
            return by_key.agg(F.zeroifnull(F.sum("n"))).first()[0]

        by_rule = df.agg(F.count("*"), *violation_counts(self.rules))
        key_violations, (total, *rule_violations) = run_concurrently(
            df.sparkSession, [count_key_violations, by_rule.first]
        )
        counts = zip(
            [PRIMARY_KEY, *(rule.name for rule in self.rules)],
            [key_violations, *rule_violations],
        )
        return total, {name: count for name, count in counts if count}

    def enforce(self, df: DataFrame, stored: DataFrame | None = None) -> int:
        """Return the row count, or raise ``ConstraintViolation`` if any constraint is violated."""
        total, violations = self.count(df, stored)
        if violations:
            raise ConstraintViolation(violations)
        return total


def all_of(name: str, rules: Iterable[Rule]) -> Rule:
    """Combine rules into one that passes only if none of them is violated."""
    return Rule(name, " AND ".join(f"NOT {rule.broken_sql}" for rule in rules))


def not_null(name: str, columns: Iterable[str]) -> Rule:
    """Require all of the columns to be non-null."""
    return Rule(name, " AND ".join(f"{column} IS NOT NULL" for column in columns))


def one_of(
    name: str, column: str, values: Iterable[str], ignore_case: bool = False
) -> Rule:
    """Require the column to be in ``values``, ignoring trailing but not leading spaces."""
    normalized = f"rtrim({column})"
    if ignore_case:
        normalized, values = f"lower({normalized})", [value.lower() for value in values]
    return Rule(name, f"{normalized} IN ({', '.join(map(sql_literal, values))})")


def greater_than(name: str, column: str, low: float) -> Rule:
    """Require the column to be strictly greater than ``low``."""
    return Rule(name, f"{column} > {low}")


def in_range(name: str, column: str, low: float, high: float) -> Rule:
    """Require the column to be between ``low`` and ``high``, inclusive."""
    return Rule(name, f"{column} >= {low} AND {column} <= {high}")


def max_length(name: str, limits: Mapping[str, int]) -> Rule:
    """Require each column to be within its length limit, measured in code points."""
    return Rule(
        name,
        " AND ".join(
            f"length({column}) <= {limit}" for column, limit in limits.items()
        ),
    )


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true when a row violates no rule."""
    return F.expr(all_of("valid", rules).condition)


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules that a row violates."""
    name_exprs = ", ".join(
        f"IF({rule.broken_sql}, '{rule.name}', NULL)" for rule in rules
    )
    return F.expr(f"concat_ws(',', {name_exprs})")


def violation_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return one aggregate per rule that counts its violations, aliased to the rule name."""
    return [F.expr(f"count_if({rule.broken_sql})").alias(rule.name) for rule in rules]


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows, adding a ``broken_rules`` column to the rejected ones."""
    is_valid = passes_rules(rules)
    return df.filter(is_valid), df.filter(~is_valid).withColumn(
        "broken_rules", broken_rules(rules)
    )


def check_constraints(
    df: DataFrame, rules: Sequence[Rule], key: Sequence[str]
) -> DataFrame:
    """Count violations per rule, reporting rows with duplicate keys under ``primary_key``.

    Rule violations are counted without shuffling rows; only the key columns are shuffled.
    """
    report = (
        df.groupBy(*key)
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            f"'{PRIMARY_KEY}' AS rule_name",
            "coalesce(sum(copies) FILTER (WHERE copies > 1), 0) AS violations",
            "coalesce(sum(copies), 0) AS rows_checked",
        )
    )
    if rules:
        counts = df.agg(F.count("*").alias("rows_checked"), *violation_counts(rules))
        by_rule = counts.unpivot(
            "rows_checked", counts.columns[1:], "rule_name", "violations"
        )
        report = report.unionByName(by_rule)
    return report.withColumn("passed", F.col("violations") == 0)
