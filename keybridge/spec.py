"""Table specifications: typed columns, widths, NOT NULL rules, defaults and keys.

Parquet tables cannot enforce a primary key, a width or a foreign key, so a
spec states them and the conform step and the check jobs enforce them.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Col:
    """One column of a table.

    ``dtype`` is a Spark SQL type name.  ``width`` limits text length in
    characters.  ``strict`` makes unparseable text reject the row; otherwise it
    becomes NULL.  ``formats`` are the accepted date formats.  A column with
    ``in_source=False`` is absent from the raw export and takes ``default``.
    """

    name: str
    dtype: str = "string"
    nullable: bool = True
    width: int | None = None
    strict: bool = True
    formats: tuple[str, ...] = ("yyyy-MM-dd",)
    in_source: bool = True
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def source_names(self) -> list[str]:
        return [c.name for c in self.columns if c.in_source]

    def ddl(self) -> str:
        """The schema as a DDL string, for readers and empty frames."""
        return ", ".join(f"`{c.name}` {c.dtype}" for c in self.columns)

    def raw_ddl(self) -> str:
        """All source columns as text: how an export is read before typing."""
        return ", ".join(f"`{n}` string" for n in self.source_names)
