"""The hotel star schema, derived lazily from the raw extracts.

:class:`HotelWarehouse` stages each extract, builds the four dimensions and
the calendar, and loads the four facts, all as lazy DataFrames; a table is
only planned when something asks for it.  Scheduled runs write these frames
as table versions (:mod:`innkeeper.plans`); reports and tests can read them
directly.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeeper.hotel import schemas as S
from innkeeper.hotel import specs as H
from innkeeper.operators.calendar import DEFAULT_END, DEFAULT_START, build_date_dim
from innkeeper.operators.facts import FactLoad, load_facts
from innkeeper.operators.joins import BROADCAST_MAX_ROWS, bounded, distinct_keys
from innkeeper.operators.quality import StageResult, validate
from innkeeper.operators.scd import build_history, latest_per_key
from innkeeper.sources.extracts import read_extract

# Dimensions expected to stay small whatever the volume of facts; their size
# is still checked before they are broadcast.
SMALL_DIMENSIONS = ("room_category_dim", "room_maintenance_type_dim")

RAW_SCHEMAS = {
    H.GUESTS: S.RAW_GUESTS, H.ROOMS: S.RAW_ROOM_CATEGORIES, H.MTYPES: S.RAW_MAINTENANCE_TYPES,
    H.BOOKINGS: S.RAW_BOOKINGS, H.BOOKING_FACTS: S.RAW_BOOKING_FACTS, H.STAYS: S.RAW_STAYS,
    H.REVENUE: S.RAW_REVENUE, H.EXPENSES: S.RAW_MAINTENANCE_EXPENSES,
}


class _LazyExtracts(dict):
    """Extracts of one folder, each scanned (planned) on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark, self._folder = spark, folder

    def __missing__(self, name: str) -> DataFrame:
        df = read_extract(self._spark, self._folder, name, RAW_SCHEMAS[name])
        self[name] = df
        return df

    def __iter__(self):
        return iter(RAW_SCHEMAS)

    def keys(self):
        return RAW_SCHEMAS.keys()

    def items(self):
        return [(name, self[name]) for name in RAW_SCHEMAS]

    def values(self):
        return [self[name] for name in RAW_SCHEMAS]


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight extracts in ``folder`` with their declared schemas (read on first use)."""
    return _LazyExtracts(spark, folder)


def stage_all(raw: dict[str, DataFrame]) -> dict[str, StageResult]:
    """Validate every extract; parent checks read the raw parent extracts."""
    return {name: validate(raw[name], H.STAGE_SPECS[name], raw) for name in H.RAW_TABLES}


class _LazyStage(dict):
    """Stage results validated on first use, one extract at a time."""

    def __init__(self, raw: dict[str, DataFrame]):
        super().__init__()
        self._raw = raw

    def __missing__(self, name: str) -> StageResult:
        result = validate(self._raw[name], H.STAGE_SPECS[name], self._raw)
        self[name] = result
        return result


class HotelWarehouse:
    """Lazy star schema over one set of raw extracts.

    ``raw`` maps extract names to DataFrames; ``boundary`` selects the
    point-in-time rule ('half_open' or 'closed'); the calendar spans
    ``calendar_start`` to ``calendar_end``.
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], boundary: str = "half_open",
                 calendar_start: dt.date = DEFAULT_START, calendar_end: dt.date = DEFAULT_END,
                 pad_names: bool = True):
        self.spark = spark
        self.raw = raw
        self.boundary = boundary
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.pad_names = pad_names

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "HotelWarehouse":
        return cls(spark, read_raw_tables(spark, folder), **kwargs)

    # staging
    @cached_property
    def staged(self) -> "_LazyStage":
        return _LazyStage(self.raw)

    def accepted(self, raw_table: str) -> DataFrame:
        return self.staged[raw_table].accepted

    # dimensions
    @cached_property
    def booking_dim(self) -> DataFrame:
        return latest_per_key(self.accepted(H.BOOKINGS), H.BOOKING_DIM)

    @cached_property
    def guests_dim(self) -> DataFrame:
        return build_history(self.accepted(H.GUESTS), H.GUESTS_DIM)

    @cached_property
    def room_category_dim(self) -> DataFrame:
        return build_history(self.accepted(H.ROOMS), H.ROOM_DIM)

    @cached_property
    def room_maintenance_type_dim(self) -> DataFrame:
        return build_history(self.accepted(H.MTYPES), H.MTYPE_DIM)

    @cached_property
    def date_dim(self) -> DataFrame:
        return build_date_dim(self.spark, self.calendar_start, self.calendar_end, self.pad_names)

    def history(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def _marked(self) -> set[str]:
        """Dimensions that are broadcast wherever they are joined."""
        return set()

    @cached_property
    def _small(self) -> dict[str, bool]:
        """Whether each size-checked dimension was small enough to broadcast."""
        return {}

    def small_dimension(self, name: str) -> DataFrame:
        """Dimension ``name``, broadcast when its size is proven small.

        The size is checked once per warehouse, for every lookup and mart.
        """
        if self.is_small(name) and name not in self._marked:
            self.__dict__[name] = F.broadcast(self.history(name))
            self._marked.add(name)
        return self.history(name)

    def is_small(self, name: str) -> bool:
        """Whether dimension ``name`` has few enough rows to be broadcast.  It cannot
        have more than its extract, whose rows are counted from file footers, and
        hardly fewer than the extract has keys; only if neither decides is the
        dimension built to be counted."""
        if name not in self._small:
            raw, most = self.raw[H.HISTORY_SOURCE[name]], BROADCAST_MAX_ROWS
            self._small[name] = (bounded(raw, most)[0] is not None
                                 or distinct_keys(raw, H.HISTORIES[name].key).count() <= most and bounded(self.history(name), most)[0] is not None)
        return self._small[name]

    # facts
    def fact_load(self, fact_table: str) -> FactLoad:
        spec = H.FACTS[fact_table]
        histories = {lk.dimension: (self.small_dimension(lk.dimension) if lk.dimension in SMALL_DIMENSIONS
                                    else F.broadcast(self.history(lk.dimension)) if self.is_small(lk.dimension)
                                    else self.history(lk.dimension)) for lk in spec.lookups}
        checked = frozenset(d for d in histories if self._small.get(d))
        large = frozenset(d for d in histories if self._small.get(d) is False)
        return load_facts(self.accepted(spec.source), spec, histories, H.HISTORIES,
                          H.FACT_COLUMNS[fact_table], self.boundary, checked=checked, large=large,
                          version_rows={d: self.raw[H.HISTORY_SOURCE[d]] for d in histories})

    @cached_property
    def _booking_load(self) -> FactLoad:
        return self.fact_load("booking_fact")

    @cached_property
    def _stay_load(self) -> FactLoad:
        return self.fact_load("stay_fact")

    @cached_property
    def _revenue_load(self) -> FactLoad:
        return self.fact_load("revenue_fact")

    @cached_property
    def _expense_load(self) -> FactLoad:
        return self.fact_load("maintenance_expense_fact")

    @property
    def booking_fact(self) -> DataFrame:
        return self._booking_load.loaded

    @property
    def stay_fact(self) -> DataFrame:
        return self._stay_load.loaded

    @property
    def revenue_fact(self) -> DataFrame:
        return self._revenue_load.loaded

    @property
    def maintenance_expense_fact(self) -> DataFrame:
        return self._expense_load.loaded

    def loads(self) -> dict[str, FactLoad]:
        return {"booking_fact": self._booking_load, "stay_fact": self._stay_load,
                "revenue_fact": self._revenue_load, "maintenance_expense_fact": self._expense_load}

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


# Warehouse tables in load order: type 1, type 2, then facts.
DIMENSION_TABLES = ["booking_dim", "room_maintenance_type_dim", "guests_dim", "room_category_dim"]
FACT_TABLES = ["revenue_fact", "booking_fact", "stay_fact", "maintenance_expense_fact"]
