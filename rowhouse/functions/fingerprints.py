"""Compact fingerprints for comparing values and rows without shuffling their full contents."""

from __future__ import annotations

from collections.abc import Iterable


def text_digest(text: str) -> str:
    """Return a collision-resistant digest: the text itself if under 32 bytes, else its SHA-256."""
    return f"if(octet_length({text}) < 32, binary({text}), unhex(sha2({text}, 256)))"


def value_hash(value: str) -> str:
    """Return a 64-bit hash, which is sufficient for pairwise value comparisons.

    Distinct numbers and timestamps never collide. Nulls are preserved.
    """
    return f"if({value} IS NULL, NULL, xxhash64({value}))"


def row_hashes(values: Iterable[str]) -> list[str]:
    """Return a 128-bit row hash as columns ``hash1`` and ``hash2``, enough for trillions of rows.

    ``xxhash64`` skips nulls, so a null indicator is hashed along with each value.
    """
    hash_args = ", ".join(f"{value} IS NULL, {value}" for value in values)
    return [f"xxhash64({seed}, {hash_args}) AS hash{seed}" for seed in (1, 2)]
