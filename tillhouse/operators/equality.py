"""Normalized row comparison, with deduplication and set difference built on it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions.text import fold_case
from tillhouse.schema import Schema


@dataclass(frozen=True)
class RowEquality:
    """Null-safe row equality on the typed values of the columns in ``schema``.

    Trailing spaces are ignored; leading ones are not.
    """

    schema: Schema
    ignore_case: bool = False

    @property
    def text_columns(self) -> list[str]:
        return [name for name, sql_type in self.schema.items() if sql_type == "string"]

    def compared(self) -> dict[str, Column]:
        """Return the normalized expression used to compare each column."""
        return {
            name: (
                F.rtrim(fold_case(name) if self.ignore_case else name)
                if name in self.text_columns
                else F.col(name)
            )
            for name in self.schema
        }

    def hashed(self) -> Column:
        """Hash the normalized columns. Equal rows share a hash; collisions are rare."""
        return F.xxhash64(*self.compared().values())

    def group(self, df: DataFrame, within: Sequence[str] = ()) -> GroupedData:
        """Group equal rows. The leading hash lets Spark sort them without comparing strings."""
        # Normalize before hashing: in one step, the optimizer infers exponentially many constraints.
        normalized = df.withColumns(self.compared())
        return normalized.groupBy(
            F.xxhash64(*self.schema).alias("_hash"), *within, *self.schema
        )


def deduplicate_rows(
    df: DataFrame, equality: RowEquality, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows by ``equality`` in each group defined by the ``within`` columns.

    Keeps the first row, ordered by the non-compared columns and then by the original text.
    Duplicates are combined before the shuffle, and the original text is shuffled alongside the
    normalized text only where normalization may change it.
    """
    text_columns = equality.text_columns
    other_columns = [
        name for name in df.columns if name not in (*equality.schema, *within)
    ]
    is_padded = F.expr(
        " OR ".join(f"endswith({name}, ' ')" for name in text_columns) or "false"
    )
    original_text = F.when(
        is_padded | F.lit(equality.ignore_case), F.struct(*text_columns)
    )
    first_rows = equality.group(df.withColumn("_spelling", original_text), within).agg(
        F.min(F.struct(*other_columns, "_spelling")).alias("_first")
    )

    output_exprs = {
        **{name: f"_first.{name}" for name in other_columns},
        **{name: f"coalesce(_first._spelling.{name}, {name})" for name in text_columns},
    }
    return first_rows.selectExpr(
        *(f"{output_exprs.get(name, name)} AS {name}" for name in df.columns)
    )


def new_rows(
    incoming: DataFrame, history: DataFrame, equality: RowEquality
) -> DataFrame:
    """Return the incoming rows that are not in the history, deduplicated by ``deduplicate_rows``.

    The set difference is a single aggregation over both inputs, in which history rows sort first.
    """
    combined = incoming.selectExpr("true AS _is_new", "*").unionByName(
        history.selectExpr("false AS _is_new", *equality.schema),
        allowMissingColumns=True,
    )
    return deduplicate_rows(combined, equality).filter("_is_new").drop("_is_new")
