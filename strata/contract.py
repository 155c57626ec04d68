"""Declarative table contracts.

A contract says which record fields a table must carry, how raw text is typed,
which values each field may take, how rows are ordered at the source, and which
bands, flags and scores the analysis layer derives.  Operators read these specs;
none of them names a concrete column, so one contract value drives the whole
Bronze -> Silver -> Gold flow.
"""

from __future__ import annotations

from dataclasses import dataclass, field

WHOLE = "whole"
DECIMAL = "decimal"


@dataclass(frozen=True)
class FieldSpec:
    """One required record field.

    ``kind`` is ``"whole"`` (typed to BIGINT, only whole numbers kept) or
    ``"decimal"`` (typed to DOUBLE).  ``allowed`` is a closed code set and
    ``value_range`` a closed ``(low, high)`` interval; either may be absent.
    """

    name: str
    kind: str = WHOLE
    allowed: tuple[int, ...] | None = None
    value_range: tuple[float, float] | None = None


@dataclass(frozen=True)
class BinSpec:
    """Labelled right-closed bins over one numeric field.

    ``edges`` has one more entry than ``labels``; bin i is ``(edges[i], edges[i+1]]``
    and the lowest bin also includes ``edges[0]``.
    """

    output: str
    source: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError(f"{self.output}: need len(edges) == len(labels) + 1")
        if list(self.edges) != sorted(set(self.edges)):
            raise ValueError(f"{self.output}: edges must be strictly increasing")


@dataclass(frozen=True)
class Condition:
    """``source <op> value`` for op in ``<, <=, >, >=, ==``; NULL never holds."""

    source: str
    op: str
    value: float

    def __post_init__(self) -> None:
        if self.op not in ("<", "<=", ">", ">=", "=="):
            raise ValueError(f"unsupported comparison {self.op!r}")


@dataclass(frozen=True)
class MetricSpec:
    """Rounded mean of ``source`` reported as ``name`` in the summaries."""

    name: str
    source: str


@dataclass(frozen=True)
class RecordContract:
    """Everything the layers need to know about one kind of record."""

    fields: tuple[FieldSpec, ...]
    label: str
    order_columns: tuple[str, ...] = (
        "_source_file",
        "_source_row_number",
        "_ingestion_timestamp_utc",
    )
    bins: tuple[BinSpec, ...] = ()
    flags: tuple[tuple[str, Condition], ...] = ()
    score_name: str | None = None
    score_terms: tuple[Condition, ...] = ()
    id_column: str = "record_id"
    means: tuple[MetricSpec, ...] = ()
    label_codes: tuple[int, ...] = (0, 1)
    extra_text_columns: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def features(self) -> list[str]:
        """Record fields other than the label."""
        return [f.name for f in self.fields if f.name != self.label]

    def spec(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def coded(self) -> list[FieldSpec]:
        return [f for f in self.fields if f.allowed is not None]

    @property
    def ranged(self) -> list[FieldSpec]:
        return [f for f in self.fields if f.value_range is not None]

    def rule_codes(self) -> list[str]:
        """Every rejection code the contract can emit, in reason order."""
        return (
            [f"missing_{n}" for n in self.names]
            + [f"invalid_{f.name}" for f in self.coded]
            + [f"out_of_range_{f.name}" for f in self.ranged]
        )
