"""Unique-key, not-null and max-length constraints: reject, count or fail on violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, split, substring_index

from erario.functions.aggregates import total
from erario.operators.joins import flag_duplicates

# Column added by validation: null for valid rows, otherwise the rejection reasons.
REJECTED_FOR = "rejected_for"


class ConstraintError(ValueError):
    """Raised when rows violate an enforced constraint."""


@dataclass(frozen=True)
class Constraints:
    """Constraints that the rows of a table must satisfy.

    ``seniority`` is the ordering column for duplicate keys: the row with the lowest value is kept
    and the rest are violations. Omit it when the key is unique by construction.
    """

    key: Sequence[str] = ()
    not_null: Sequence[str] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    seniority: str | None = None

    def row_rules(self) -> dict[str, str]:
        """Map each row-level ``rule:column`` to a SQL predicate that is true on violation."""
        return {
            **{f"not_null:{name}": f"`{name}` IS NULL" for name in self.not_null},
            **{
                f"width:{name}": f"length(`{name}`) > {max_len}"
                for name, max_len in self.widths.items()
            },
        }


def with_rejection_reasons(df: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
    """Add ``rejected_for``, listing the names of all SQL ``predicates`` that a row matches."""
    reasons_sql = ", ".join(
        f"IF({sql}, '{rule}', NULL)" for rule, sql in predicates.items()
    )
    return df.withColumn(
        REJECTED_FOR, expr(f"nullif(concat_ws(',', {reasons_sql}), '')")
    )


def validate_rows(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Add ``rejected_for``, listing every ``rule:column`` that a row violates."""
    predicates = constraints.row_rules()
    if constraints.seniority:
        df = flag_duplicates(df, constraints.key, constraints.seniority, "_repeat")
        predicates[f"key:{constraints.key[0]}"] = "_repeat"
    return with_rejection_reasons(df, predicates).drop("_repeat")


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the ``rejected_*`` columns."""
    rejection_cols = [
        name for name in validated_df.columns if name.startswith("rejected_")
    ]
    return validated_df.filter(col(REJECTED_FOR).isNull()).drop(*rejection_cols)


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter(col(REJECTED_FOR).isNotNull())


def count_violations(validated_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the violation count ``n`` for each violated ``rule`` and ``column_name``.

    For pre-aggregated input, ``weight`` names the column that holds the row count.
    """
    violations_df = validated_df.withColumn("broken", explode(split(REJECTED_FOR, ",")))
    return violations_df.groupBy(
        substring_index("broken", ":", 1).alias("rule"),
        substring_index("broken", ":", -1).alias("column_name"),
    ).agg(F.sum(weight or lit(1)).alias("n"))


def enforce_constraints(
    df: DataFrame, constraints: Constraints, table_name: str
) -> int:
    """Validate and count the rows in one pass, raising ``ConstraintError`` on any violation."""
    predicates = constraints.row_rules()
    key_counts_df = df.groupBy(*constraints.key).agg(
        count("*").alias("rows"),
        *(expr(f"count_if({sql})").alias(rule) for rule, sql in predicates.items()),
    )
    agg_exprs = [total(name, "bigint").alias(name) for name in ("rows", *predicates)]
    if constraints.key:
        agg_exprs.append(F.sum(col("rows") - 1).alias(f"key:{constraints.key[0]}"))
    counts = key_counts_df.agg(*agg_exprs).first().asDict()
    n_rows = counts.pop("rows")
    if violations := {rule: n for rule, n in counts.items() if n}:
        raise ConstraintError(f"{table_name} breaks its constraints: {violations}")
    return n_rows
