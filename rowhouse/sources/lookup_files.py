"""Resolve a lookup table's rows and schema by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rowhouse.lookups import LOOKUP_TABLES, lookup_jsonl, lookup_schema
from rowhouse.operators.formats import JSONL
from rowhouse.schemas import TableSchema
from rowhouse.sources.schema_files import find_schemas
from rowhouse.storage.location import AnyPath, Location

# Lookups are loaded into driver memory. Anything larger can be restored as a regular table.
MAX_LOOKUP_BYTES = 16 << 20


@dataclass(frozen=True)
class Lookup:
    """A small table of labels, with its ``content`` serialized in the release format."""

    schema: TableSchema
    content: bytes

    @property
    def name(self) -> str:
        return self.schema.name

    @classmethod
    def packaged(cls, name: str) -> Lookup:
        if name not in LOOKUP_TABLES:
            raise FileNotFoundError(
                f"lookup {name} is not packaged and has no file {name}.jsonl"
            )
        return cls(lookup_schema(name), lookup_jsonl(name))


def find_lookups(
    spark: SparkSession, names: Sequence[str], lookup_dir: AnyPath | None = None
) -> list[Lookup]:
    """Load each lookup from ``<Name>.jsonl`` in ``lookup_dir``, falling back to the packaged one.

    An optional ``<Name>.json`` sidecar overrides the default schema of ``Id`` and ``Type``, so
    adding a lookup, entry or column requires no code change.
    """
    folder = Location.of(spark, lookup_dir).require_folder() if lookup_dir else None
    return [
        _read_lookup_from_folder(name, folder) if folder else Lookup.packaged(name)
        for name in names
    ]


def _read_lookup_from_folder(name: str, folder: Location) -> Lookup:
    data_file = folder / JSONL.file_name(name)
    has_schema = (folder / f"{name}.json").exists()
    if not data_file.exists():
        if has_schema:
            raise FileNotFoundError(
                f"{folder} has the schema of {name}, but no {data_file.name}"
            )
        return Lookup.packaged(name)
    if data_file.size() > MAX_LOOKUP_BYTES:
        raise ValueError(f"{data_file} is too large for a lookup")
    schema = (
        find_schemas(folder.spark, [name], folder)[0]
        if has_schema
        else lookup_schema(name)
    )
    return Lookup(schema, data_file.read_bytes())
