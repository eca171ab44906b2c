"""Losslessly parse the attributes of a single-line ``<row .../>`` element, without a schema.

Spark's XML functions cannot do this: they need the attribute names in advance, ignore their case,
limit their length and drop any content after the element. Spark's regex functions can, but take
three times as long, so this step uses Arrow UDFs.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from xml.parsers import expat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# XML entities used in dumps. Each is uniquely identified by its second and fourth characters.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
    "&quot;": '"',
    "&apos;": "'",
    "&#xA;": "\n",
    "&#xD;": "\r",
    "&#x9;": "\t",
}

# Standard dump line format. Values allow any XML 1.0 character except controls, ", & and <.
_LITERAL_CHAR_PATTERN = r"[ !#-%'-;=-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
_SIMPLE_ROW_PATTERN = rf'^[ \t]*<row(?: [A-Za-z]\w*="(?:{_LITERAL_CHAR_PATTERN}|{"|".join(ENTITIES)})*")* ?/>$'

CELLS_TYPE = (
    StructType()
    .add("texts", ArrayType(StringType()))
    .add("others", MapType(StringType(), StringType()))
)


def is_row_line(line: str) -> str:
    """Check whether the line starts with ``<row`` after whitespace. It may still be malformed."""
    return rf"(startswith({line}, '  <row') OR {line} RLIKE r'\A\s*<row')"


def attributes(line: str) -> Column:
    """Return the decoded attributes as a map in source order, or null if the line is malformed.

    The line must be exactly one well-formed ``row`` element with no content.
    """
    return F.arrow_udf(parse_batch, CELLS_TYPE["others"].dataType)(F.expr(line))


def cells(line: str, names: Sequence[str]) -> Column:
    """Parse like ``attributes``, but extract the values for ``names`` into an array, in order.

    Returns a struct of the ``texts`` array, with nulls for missing attributes, and the ``others``
    map, which is null for a malformed line. Spark maps are not indexed, so looking up the names
    afterwards would scan a record's attributes once per column.
    """

    def parse_into_cells(lines: pa.Array) -> pa.Array:
        return _split_declared_attributes(parse_batch(lines), names)

    return F.arrow_udf(parse_into_cells, CELLS_TYPE)(F.expr(line))


def parse_batch(lines: pa.Array) -> pa.Array:
    """Parse simple lines with a vectorized fast path, falling back to Expat for the rest."""
    lines = lines.cast(pa.string())
    is_simple = pc.match_substring_regex(lines, _SIMPLE_ROW_PATTERN).fill_null(False)
    attr_maps, has_duplicates = _split_on_quotes(pc.if_else(is_simple, lines, ""))
    fallback_indices = np.flatnonzero(has_duplicates | ~np.asarray(is_simple))
    if not fallback_indices.size:
        return attr_maps
    fallback_maps = [
        _parse_element(line)
        for line in lines.take(fallback_indices).cast(pa.binary()).to_pylist()
    ]
    take_indices = np.arange(len(lines))
    take_indices[fallback_indices] = len(lines) + np.arange(fallback_indices.size)
    return pa.concat_arrays([attr_maps, pa.array(fallback_maps, attr_maps.type)]).take(
        take_indices
    )


def _split_on_quotes(lines: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return attribute maps for simple or empty lines, and a mask of lines with duplicate names.

    A line with n attributes splits into 2n + 1 tokens: name, value, name, value, ..., end.
    """
    tokens = pc.split_pattern(lines, '"')
    attr_counts = np.diff(tokens.offsets) // 2
    line_indices = np.repeat(np.arange(len(lines)), attr_counts)
    name_indices = 2 * np.arange(line_indices.size) + line_indices

    # A batch has few distinct names, so dictionary-encode them and trim each only once.
    raw_names = tokens.values.take(name_indices).dictionary_encode()
    trimmed_names = pc.replace_substring_regex(
        raw_names.dictionary, "^.* |=", ""
    ).dictionary_encode()
    names = trimmed_names.take(raw_names.indices)

    # Pack the line index and name ID into one integer so duplicates are adjacent after sorting.
    packed_keys = np.sort(line_indices << 32 | names.indices.to_numpy())
    has_duplicates = np.zeros(len(lines), bool)
    has_duplicates[packed_keys[1:][packed_keys[1:] == packed_keys[:-1]] >> 32] = True

    values = _decode_entities(tokens.values.take(name_indices + 1))
    offsets = np.append(0, np.cumsum(attr_counts))
    return (
        pa.MapArray.from_arrays(offsets, names.dictionary_decode(), values),
        has_duplicates,
    )


def _decode_entities(values: pa.Array) -> pa.Array:
    """Decode the XML entities in values from simple lines, in one pass over the byte buffer."""
    _, offset_buffer, byte_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1)
    data = np.frombuffer(byte_buffer, np.uint8, offsets[-1]).copy()
    starts = np.flatnonzero(data == ord("&"))
    if not starts.size:
        return values

    second_bytes = data[starts + 1]
    fourth_bytes = data[starts + 3]
    skip_lengths = np.zeros_like(starts)
    for entity, character in ENTITIES.items():
        matches = np.flatnonzero(
            (second_bytes == ord(entity[1])) & (fourth_bytes == ord(entity[3]))
        )
        data[starts[matches]] = ord(character)
        skip_lengths[matches] = len(entity) - 1

    # Each entity's first byte is now decoded. Take alternate segments to drop its remaining bytes.
    boundaries = np.r_[
        0, np.c_[starts + 1, starts + 1 + skip_lengths].ravel(), data.size
    ]
    decoded_segments = _to_string_array(boundaries, pa.py_buffer(data)).take(
        np.arange(0, boundaries.size, 2)
    )
    offset_shifts = np.r_[0, np.cumsum(skip_lengths)][np.searchsorted(starts, offsets)]
    return _to_string_array(offsets - offset_shifts, decoded_segments.buffers()[2])


def _to_string_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.StringArray.from_buffers(
        offsets.size - 1, pa.py_buffer(offsets.astype("i4")), data
    )


def _parse_element(line: bytes | None) -> dict[str, str] | None:
    """Parse one line's attributes with Expat, or return None if it is malformed."""
    nodes = []
    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = lambda name, attrs: nodes.append(
        attrs if name == "row" else None
    )
    # Any content inside or next to the element adds a second node, which invalidates the line.
    parser.CharacterDataHandler = parser.StartCdataSectionHandler = (
        lambda *_: nodes.append(None)
    )
    parser.CommentHandler = parser.ProcessingInstructionHandler = (
        lambda *_: nodes.append(None)
    )
    try:
        parser.Parse(line or b"", True)
    except expat.ExpatError:
        return None
    return nodes[0] if len(nodes) == 1 else None


def _split_declared_attributes(attr_maps: pa.Array, names: Sequence[str]) -> pa.Array:
    """Split each attribute map into an array of values for ``names`` and a map of the rest."""
    column_indices = (
        pc.index_in(attr_maps.keys, pa.array(names, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    line_indices = np.repeat(np.arange(len(attr_maps)), np.diff(attr_maps.offsets))
    declared_indices = np.flatnonzero(column_indices >= 0)
    extra_indices = np.flatnonzero(column_indices < 0)

    take_indices = np.full(len(attr_maps) * len(names), -1)
    take_indices[
        line_indices[declared_indices] * len(names) + column_indices[declared_indices]
    ] = declared_indices
    values = attr_maps.items.take(pa.array(take_indices, mask=take_indices < 0))
    declared_values = pa.ListArray.from_arrays(
        np.arange(len(attr_maps) + 1) * len(names), values
    )

    offsets = np.searchsorted(extra_indices, attr_maps.offsets)
    entries = attr_maps.keys.take(extra_indices), attr_maps.items.take(extra_indices)
    extra_attrs = pa.MapArray.from_arrays(offsets, *entries, mask=attr_maps.is_null())
    return pa.StructArray.from_arrays([declared_values, extra_attrs], CELLS_TYPE.names)
