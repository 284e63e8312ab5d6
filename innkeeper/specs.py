"""Configuration records for staging, dimension and fact loads.

Each load is described by a small frozen dataclass instead of code, so a new
table is added by writing one more spec.  Generic operators read only these
records; nothing in the operators knows a table or column of a particular
warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ParentCheck:
    """A referential rule: ``column`` must exist in ``parent_table.parent_column``."""

    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class StageSpec:
    """How one raw extract is validated and staged.

    ``date_columns`` must hold a date or timestamp, ``non_negative`` columns a
    number that is zero or more, and every column must be non-null.
    ``change_column`` is the source clock used for incremental extracts.
    """

    table: str
    schema: StructType
    date_columns: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    parents: tuple[ParentCheck, ...] = ()
    change_column: str = "last_update"
    load_column: str = "load_dttm"

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.schema.fieldNames())


@dataclass(frozen=True)
class HistorySpec:
    """A type 2 dimension: one row per version of each business key.

    ``active_flag`` names the source column that is false for a soft delete;
    ``None`` means the source never deletes.  ``revive`` lets a key return after
    a delete with a new version; with ``False`` a deleted key stays closed.
    """

    table: str
    key: str
    tracked: tuple[str, ...]
    sk_column: str
    changed_at: str = "last_update"
    loaded_at: str = "load_dttm"
    active_flag: str | None = "is_active_in_source"
    revive: bool = True


@dataclass(frozen=True)
class OverwriteSpec:
    """A type 1 dimension: the latest landed row per key, no history.

    Rows are ordered by ``order`` (all descending) and then by the payload
    columns, so ties resolve the same way on every run.
    """

    table: str
    key: str
    payload: tuple[str, ...]
    order: tuple[str, ...] = ("load_dttm", "last_update")


@dataclass(frozen=True)
class Lookup:
    """A point-in-time surrogate-key lookup of a fact against a history.

    The fact's ``fact_key`` is matched to ``dimension``'s business key and the
    version valid at the fact's ``at`` column is chosen.  ``name`` is the label
    reported when the lookup fails; ``valid_from_as`` optionally keeps the
    matched version's start for checking.
    """

    name: str
    dimension: str
    fact_key: str
    valid_from_as: str | None = None


@dataclass(frozen=True)
class FactSpec:
    """A fact load: lookups to apply, dates to key and the columns to keep."""

    table: str
    source: str
    lookups: tuple[Lookup, ...] = ()
    date_keys: tuple[tuple[str, str], ...] = ()
    measures: tuple[str, ...] = ()
    at: str = "created_at"
    row_id: str | None = None
    drop_after_lookup: tuple[str, ...] = field(default=())
