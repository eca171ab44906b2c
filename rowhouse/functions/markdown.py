"""Split Markdown post bodies into lines, or into text and code blocks."""

from __future__ import annotations

from rowhouse.functions.sql import quote

# With these flags, ^ treats only LF as a line terminator.
_MULTILINE_FLAGS = "(?md)"
_FENCE_PATTERN = quote(_MULTILINE_FLAGS + r"^```[^\n]*")
_NON_BLANK_LINE_PATTERN = r"[ \t]*+[^\n]++"
_INDENT_PATTERN = r" {4}|\t"


def _consecutive_lines_pattern(line_pattern: str) -> str:
    """Build a regex for consecutive matching lines, including blank lines between them.

    Possessive quantifiers avoid using the stack for backtracking.
    """
    return rf"^{line_pattern}(?:\n(?:[ \t]*+\n)*+{line_pattern})*+"


_FENCED_BLOCK_PATTERN = quote(
    _MULTILINE_FLAGS + _consecutive_lines_pattern(_NON_BLANK_LINE_PATTERN)
)
_UNFENCED_BLOCK_PATTERN = quote(
    f"{_MULTILINE_FLAGS}{_consecutive_lines_pattern(f'(?={_INDENT_PATTERN}){_NON_BLANK_LINE_PATTERN}')}|{_consecutive_lines_pattern(f'(?!{_INDENT_PATTERN}){_NON_BLANK_LINE_PATTERN}')}"
)


def extract_blocks(text: str) -> str:
    """Extract the Markdown blocks in order, as an array of ``(kind, content)`` structs.

    A line is ``code`` if it is inside triple-backtick fences or indented by four spaces or a tab,
    and ``text`` otherwise. A block is a maximal run of lines of one kind, excluding surrounding
    blank lines. Fences end a block and are dropped. An unclosed fence extends to the end.
    """
    fenced_blocks = f"""transform(
        regexp_extract_all(stretch, {_FENCED_BLOCK_PATTERN}, 0),
        content -> named_struct('kind', 'code', 'content', content))"""
    unfenced_blocks = rf"""transform(
        regexp_extract_all(stretch, {_UNFENCED_BLOCK_PATTERN}, 0),
        content -> named_struct(
            'kind', if(startswith(content, '    ') OR startswith(content, '\t'), 'code', 'text'),
            'content', content))"""
    segments = f"split({_normalize_line_endings(text)}, {_FENCE_PATTERN})"
    return f"flatten(transform({segments}, (stretch, i) -> if(i % 2 = 1, {fenced_blocks}, {unfenced_blocks})))"


def lines(text: str) -> str:
    """Split the text into lines on CRLF or LF."""
    return rf"split({_normalize_line_endings(text)}, '\n')"


def extract_non_empty_lines(text: str) -> str:
    """Return the non-empty lines, or an empty array if the text is null."""
    return f"coalesce(array_remove({lines(text)}, ''), array())"


def _normalize_line_endings(text: str) -> str:
    return rf"replace({text}, '\r\n', '\n')"
