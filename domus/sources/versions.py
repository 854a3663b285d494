"""Tables that change a part at a time, with all changes of a run becoming visible at once.

A table is kept in numbered parts.  A run adds a part with its new rows, and notes the keys
whose older rows no longer count; the rows themselves stay where they are.  So a run writes
about as much as it changes, however large the tables are.  Last of all it stores a manifest,
the list of every table's parts.  Readers follow the newest complete manifest, so a run that
fails half-way changes nothing, and may simply be run again.  Nothing is ever deleted; parts that
no manifest in use names can be expired.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from domus.sources.tables import new_run_id, read_snapshot, write_snapshot

MANIFEST = "manifest"
#: The number of the part that a row was written to.
PART = "__part"
CHANGED = "changed_key"


@dataclass
class Versions:
    """The current parts of every table below ``root``: (table, part number) -> folder."""

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=new_run_id)
    parts: dict[tuple[str, int], str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Versions:
        """The tables as the newest complete run left them; none before the first run."""
        try:
            rows = read_snapshot(spark, root, MANIFEST).collect()  # one row per part, not per row
        except FileNotFoundError:
            rows = []
        return cls(spark, root, parts={(r["table"], r["part"]): r["path"] for r in rows})

    def numbers(self, table: str) -> list[int]:
        return sorted(part for name, part in self.parts if name == table)

    def read(self, table: str, schema: StructType, only: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of some of its parts."""
        chosen = [n for n in self.numbers(table) if only is None or n in set(only)]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.parts[table, n] for n in chosen])

    def replace(self, table: str, rows: DataFrame) -> None:
        """Store ``rows`` as the whole table."""
        path = write_snapshot(rows, self.root, table, self.run_id)
        self.parts = {at: p for at, p in self.parts.items() if at[0] != table} | {(table, 0): path}

    def add(self, table: str, rows: DataFrame, part: int) -> None:
        """Store ``rows`` as a further part of the table."""
        self.parts[table, part] = write_snapshot(rows.withColumn(PART, F.lit(part)), self.root, table, self.run_id)

    def void(self, changes: str, keys: DataFrame, part: int) -> None:
        """Note the keys, the only column of ``keys``, whose rows in parts before this one no longer count."""
        self.add(changes, keys.toDF(CHANGED), part)

    def current(self, table: str, schema: StructType, key: str, changes: str) -> DataFrame:
        """The table's rows but those whose ``key`` is in a later part of the table ``changes`` (see ``void``)."""
        rows = self.read(table, StructType([*schema.fields, StructField(PART, IntegerType())]))
        if not self.numbers(changes):
            return rows.drop(PART)
        later = self.read(changes, StructType([StructField(CHANGED, schema[key].dataType), StructField(PART, IntegerType())]))
        later = later.select(F.col(CHANGED).alias("__key"), F.col(PART).alias("__later"))
        return rows.join(later, F.col(key).eqNullSafe(F.col("__key")) & (F.col(PART) < F.col("__later")), "left_anti").drop(PART)

    def merge(self, table: str, rows: DataFrame, part: int) -> None:
        """Store ``rows`` as the only part of the table, in place of all up to now."""
        path = write_snapshot(rows.withColumn(PART, F.lit(part)), self.root, table)
        self.parts = {at: p for at, p in self.parts.items() if at[0] != table} | {(table, part): path}

    def publish(self) -> None:
        """Make all changes visible."""
        rows = [(table, part, path) for (table, part), path in self.parts.items()]
        write_snapshot(self.spark.createDataFrame(rows, "table string, part int, path string").coalesce(1),
                       self.root, MANIFEST, self.run_id)
