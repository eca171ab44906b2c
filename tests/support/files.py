"""Helpers for writing small input files and inspecting output files without Spark."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from pathlib import Path

import pytest

from rowhouse.storage.location import Location


def sample_folder(scale_factor: str = "sf0.01") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def write_dump_file(output_dir: Path, table: str, lines: Iterable[str]) -> Path:
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / f"{table}.xml"
    path.write_text(
        "\n".join(['<?xml version="1.0"?>', "<table>", *lines, "</table>"]), "utf-8"
    )
    return path


def local(location: Location) -> Path:
    return Path(location.mounted_path)


def json_lines(content: bytes) -> list[dict]:
    return [json.loads(line) for line in content.splitlines()]


def list_names(directory: Location) -> list[str]:
    return sorted(entry.name for entry in local(directory).iterdir())


def snapshot_mtimes(directory: Location) -> dict[Path, int]:
    """Map every file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in local(directory).rglob("*")
        if path.is_file()
    }
