"""Line-delimited record formats: XML dump files and JSONL release files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from rowhouse.functions import json_rows, xml_rows


@dataclass(frozen=True)
class RecordFormat:
    """A format's file extension and the expressions that parse its lines."""

    extension: str
    is_row_line: Callable[[str], str]
    attributes: Callable[[str], Column]
    cells: Callable[[str, Sequence[str]], Column]

    def file_name(self, table: str) -> str:
        return table + self.extension


XML = RecordFormat(".xml", xml_rows.is_row_line, xml_rows.attributes, xml_rows.cells)
JSONL = RecordFormat(
    ".jsonl", json_rows.is_row_line, json_rows.attributes, json_rows.cells
)
