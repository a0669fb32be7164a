"""Declared table schemas: typed columns with an optional length limit and default.

A ``TableSpec`` is what a load validates against and what writes conform to. Integer columns
are ``bigint``; exact numbers are ``decimal(38,0)`` unless declared otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    type: str = "string"
    max_length: int | None = None
    default: str | None = None  # a SQL expression, e.g. "'NEW'" or "current_date()"
    nullable: bool = True  # False: an empty value is an error (keys)


@dataclass(frozen=True)
class TableSpec:
    name: str
    fields: tuple[Field, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)


def spec(name: str, *fields: Field | tuple) -> TableSpec:
    return TableSpec(name, tuple(f if isinstance(f, Field) else Field(*f) for f in fields))


def default_value(f: Field) -> Column:
    if f.default is None:
        return F.lit(None).cast(f.type)
    return F.expr(f.default).cast(f.type)


def conform(df: DataFrame, table: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """Insert-by-position coercion: map ``df``'s columns to ``columns`` (default: all target columns),
    cast each to its declared type and fill the columns left out from their defaults."""
    targets = list(columns) if columns is not None else table.names
    if len(targets) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(targets)} target columns")
    given = dict(zip(targets, df.columns))
    types = dict(df.dtypes)
    out = []
    for f in table.fields:
        if f.name not in given:
            out.append(default_value(f).alias(f.name))
            continue
        src = F.col(f"`{given[f.name]}`")
        if f.type in ("bigint", "int", "smallint") and types[given[f.name]] in ("string", "double", "float"):
            # text and floating values round half away from zero by way of an exact decimal
            exact = F.trim(src).try_cast("decimal(38,12)") if types[given[f.name]] == "string" else src.try_cast("decimal(38,12)")
            src = F.round(exact, 0).try_cast(f.type)
        else:
            src = src.try_cast(f.type)
        out.append(src.alias(f.name))
    return df.select(*out)
