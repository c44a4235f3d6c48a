"""Panel description shared by every operator.

A :class:`PanelSpec` names the roles of the snapshot columns (entity id, time,
load time, numeric channels, category channels, funnel state) and the sequence
geometry (history length ``L`` and number of horizons ``H``). No operator
hard-codes a business column; they all read names from the spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# The five funnel states of a customer, as stored in the data.
FUNNEL_STATES = (
    "NON_ACTIVE_USER",
    "ACTIVE_USER",
    "GROSS_NEW_USER",
    "ACTIVE_SUBSCRIBER",
    "PAST_SUBSCRIBER",
)

NEW_USER = "GROSS_NEW_USER"
ACTIVE_SUBSCRIBER = "ACTIVE_SUBSCRIBER"
INACTIVE = "NON_ACTIVE_USER"
UNKNOWN = "UNKNOWN"
# The id that activity without a known customer is booked on.
ANONYMOUS = "0000000000000000"

# Category channels in declaration order; funnel is last.
DEFAULT_CATEGORIES = ("country", "source_a", "purpose_a", "source_b", "purpose_b", "funnel")


@dataclass(frozen=True)
class PanelSpec:
    """Column roles and sequence geometry of a snapshot panel."""

    numerics: tuple[str, ...]
    categories: tuple[str, ...] = DEFAULT_CATEGORIES
    entity: str = "entity_id"
    time: str = "snapshot_time"
    loaded: str = "loaded_at"
    value: str = "value"
    funnel: str = "funnel"
    history: int = 12
    horizons: int = 12
    label_prefix: str = "label_"
    code_prefix: str = "code_"
    states: tuple[str, ...] = field(default=FUNNEL_STATES)

    def __post_init__(self):
        if self.value not in self.numerics or self.numerics[0] != self.value:
            raise ValueError("the value channel must be the first numeric channel")
        if self.funnel not in self.categories:
            raise ValueError("the funnel column must be a category channel")

    @classmethod
    def from_snapshots(cls, snapshots: DataFrame, **overrides) -> "PanelSpec":
        """Infer numeric channels from a snapshot table: every numeric column
        other than the id and times, in table order (value first)."""
        cats = tuple(overrides.pop("categories", DEFAULT_CATEGORIES))
        skip = {overrides.get("entity", "entity_id"), overrides.get("time", "snapshot_time"),
                overrides.get("loaded", "loaded_at")} | set(cats)
        nums = tuple(f.name for f in snapshots.schema.fields
                     if f.name not in skip and isinstance(f.dataType, NumericType))
        return cls(numerics=nums, categories=cats, **overrides)

    @property
    def counters(self) -> tuple[str, ...]:
        return self.numerics[1:]

    @property
    def codes(self) -> tuple[str, ...]:
        return tuple(self.code_prefix + c for c in self.categories)

    def code_of(self, category: str) -> str:
        return self.code_prefix + category

    def label_names(self, outcome_dates) -> tuple[str, ...]:
        """Label columns are named by the prefix and the ISO outcome date."""
        return tuple(f"{self.label_prefix}{d.isoformat()}" for d in outcome_dates)

    @property
    def funnel_index(self) -> int:
        return self.categories.index(self.funnel)
