"""Declarative data-quality checks on bronze and the star schema.

A check passes when it finds nothing.  ``unique`` counts distinct non-NULL
values held by more than one row; ``not_null`` counts NULL rows;
``relationships`` counts child rows whose non-NULL key has no parent row.
Every count is one aggregate; the keys are counted per value before any join,
so a repeated key crosses the network once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised when a check of error severity fails and the run must stop."""

    def __init__(self, failed: list[dict]):
        self.failed = failed
        names = ", ".join(f"{f['check_name']} ({f['failures']})" for f in failed)
        super().__init__(f"data-quality checks failed: {names}")


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    test: str
    parent: str | None = None
    parent_column: str | None = None
    severity: str = "error"

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}.{self.test}"


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by two or more rows, with their number of rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def orphan_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, and how many child rows hold each."""
    keys = (child.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("orphan_rows")))
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    return keys.join(parents, key, "left_anti")


def failing_rows(df: DataFrame, predicate) -> DataFrame:
    """Rows where ``predicate`` does not hold; a NULL result fails too."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def _rows(df: DataFrame, entries: list[tuple[Check, object]]) -> DataFrame:
    """One aggregate over ``df`` producing a (check_name, failures, severity) row per entry."""
    items = F.explode(F.array(*[
        F.struct(F.lit(c.name).alias("check_name"), F.coalesce(expr, F.lit(0)).cast("bigint").alias("failures"),
                 F.lit(c.severity).alias("severity")) for c, expr in entries]))
    return df.select(items.alias("__c")).select("__c.*")


def _table_checks(checks: list[Check], tables: dict[str, DataFrame]) -> list[DataFrame]:
    """All checks of one table, sharing passes: a key column's uniqueness and NULL checks come
    from one count per value, every other NULL check from one table-wide aggregate."""
    df = tables[checks[0].table]
    out = []
    unique_cols = [c.column for c in checks if c.test == "unique"]
    covered = set()
    for col in unique_cols:
        per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
        entries = [(next(c for c in checks if c.test == "unique" and c.column == col),
                    F.count_if(F.col(col).isNotNull() & (F.col("__n") > 1)))]
        null_check = [c for c in checks if c.test == "not_null" and c.column == col]
        if null_check:
            covered.add(col)
            entries.append((null_check[0], F.sum(F.when(F.col(col).isNull(), F.col("__n")))))
        out.append(_rows(per_value.agg(*[e.alias(f"__e{i}") for i, (_, e) in enumerate(entries)]),
                         [(c, F.col(f"__e{i}")) for i, (c, _) in enumerate(entries)]))
    nulls = [c for c in checks if c.test == "not_null" and c.column not in covered]
    if nulls:
        agg = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"__n{i}") for i, c in enumerate(nulls)])
        out.append(_rows(agg, [(c, F.col(f"__n{i}")) for i, c in enumerate(nulls)]))
    for c in checks:
        if c.test == "relationships":
            orphans = orphan_keys(df, c.column, tables[c.parent], c.parent_column)
            out.append(_rows(orphans.agg(F.sum("orphan_rows").alias("__o")), [(c, F.col("__o"))]))
        elif c.test not in ("unique", "not_null"):
            raise ValueError(f"unknown test {c.test}")
    return out


def run_checks(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check: check_name, failures, passed, severity."""
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    parts = [p for cs in by_table.values() for p in _table_checks(cs, tables)]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select("check_name", "failures", (F.col("failures") == 0).alias("passed"), "severity")


def failed_checks(report: DataFrame) -> DataFrame:
    return report.where(F.col("failures") > 0).select("check_name", "failures", "severity")


def enforce(report: DataFrame) -> list[dict]:
    """Stop the run on any failed error-severity check; return the failed checks otherwise.

    Warnings are returned but never stop the run.
    """
    failed = [r.asDict() for r in failed_checks(report).collect()]
    errors = [f for f in failed if f["severity"] == "error"]
    if errors:
        raise QualityGateError(errors)
    return failed
