"""Import externally loaded rows into bronze or silver and report constraint violations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import snapshot
from tillhouse.operators.joins import look_up, intersect_keys
from tillhouse.operators.rules import (
    PRIMARY_KEY,
    Constraints,
    ConstraintViolation,
    all_of,
)
from tillhouse.plans.audit import LoadResult, logged
from tillhouse.plans.bronze import import_history
from tillhouse.plans.cleansing import TEXT_LENGTH
from tillhouse.plans.silver import append_silver
from tillhouse.plans.warehouse import BRONZE, SILVER, Warehouse

IMPORTS = {"bronze": (BRONZE, import_history), "silver": (SILVER, append_silver)}

_OTHER_RULES = "other_rules"


@dataclass(frozen=True)
class ImportResult:
    """Import status and row counts. A row can count toward multiple violation types."""

    status: str
    offered_rows: int
    key_violations: int
    length_violations: int
    rule_violations: int


def try_import(warehouse: Warehouse, layer: str, df: DataFrame) -> ImportResult:
    """Atomically append versions to ``bronze`` or order lines to ``silver``, and log the load.

    Any duplicate or existing key, text length violation or failed rule sets the status to
    ``refused``. The load log then lists each violated constraint with its row count.
    """
    spec, append_fn = IMPORTS[layer]
    key = spec.constraints.key
    rules = spec.constraints.rules
    other_rules = all_of(_OTHER_RULES, [rule for rule in rules if rule != TEXT_LENGTH])
    with logged(warehouse, layer, {None: "import"}) as results:
        existing = warehouse.table(spec).read()
        total, violations = Constraints(key, (*rules, other_rules)).count(df, existing)
        counts = [
            violations.get(name, 0)
            for name in (PRIMARY_KEY, TEXT_LENGTH.name, _OTHER_RULES)
        ]
        violations.pop(_OTHER_RULES, None)
        if violations:
            results.append(
                LoadResult(None, total, 0, total, str(ConstraintViolation(violations)))
            )
        else:
            append_fn(warehouse, df)
            results.append(LoadResult(None, total, total, 0))
    return ImportResult("refused" if violations else "imported", total, *counts)


def filter_new_rows(warehouse: Warehouse, layer: str, df: DataFrame) -> DataFrame:
    """Return the rows to import whose key does not yet exist in ``bronze`` or ``silver``.

    An import scans its input several times. The rows are shuffled only if the keys to exclude are
    too large to broadcast, and then only once.
    """
    spec, _ = IMPORTS[layer]
    key = spec.constraints.key
    existing_keys = intersect_keys(warehouse.table(spec).read(), df, [key])
    new_rows = look_up(
        df, existing_keys, spread_by=F.xxhash64(*df.columns), how="left_anti"
    )
    return new_rows if existing_keys.fits_broadcast else snapshot(new_rows)
