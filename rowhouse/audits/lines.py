"""Profile the raw lines of a dump without parsing them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowhouse.functions.json_rows import is_blank
from rowhouse.functions.sql import quote, total
from rowhouse.operators.formats import XML
from rowhouse.operators.frames import summarize
from rowhouse.operators.records import row_lines

PERCENTILES = (50, 90, 99)

_ROW_FRAGMENT_PATTERN = quote(r"(?i)<row|/>[ \t]*+\z")


def count_lines(lines: DataFrame) -> DataFrame:
    """Count total, row and blank lines per file, with the total and maximum row size in bytes."""
    line_stats = lines.selectExpr(
        "file_name",
        f"if({XML.is_row_line('line')}, bigint(octet_length(line)), NULL) AS size",
        f"NOT contains(line, '<') AND {is_blank('line')} AS is_blank",
    )
    return summarize(
        line_stats,
        ["file_name"],
        "count(*) AS n_lines",
        "count(size) AS n_row_lines",
        "count_if(is_blank) AS n_blank",
        f"{total('size')} AS row_bytes",
        "coalesce(max(size), 0) AS max_row_bytes",
    )


def find_skipped_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that a load silently skips, flagging possible row fragments."""
    return lines.where(f"NOT {XML.is_row_line('line')}").selectExpr(
        "line_id",
        "file_name",
        "line",
        f"line RLIKE {_ROW_FRAGMENT_PATTERN} AS may_hold_row",
    )


def compute_record_size_quantiles(lines: DataFrame) -> DataFrame:
    """Compute the p50, p90, p99 and maximum row line size in bytes for each file.

    Percentiles come from a histogram of line sizes, partially aggregated in each task. It is exact,
    yet smaller than the combined per-task quantile sketches would be: n distinct sizes require
    n^2 / 2 bytes of input, so even a terabyte has fewer than 1.5 million distinct sizes.
    """
    histogram = summarize(
        row_lines(lines),
        ["file_name", "bigint(octet_length(line)) AS size"],
        "count(*) AS n",
    )
    cumulative_counts = histogram.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY file_name ORDER BY size) AS n_up_to",
        "sum(n) OVER (PARTITION BY file_name) AS n_all",
    )
    return summarize(
        cumulative_counts,
        ["file_name"],
        "sum(n) AS n_row_lines",
        *(
            f"min(size) FILTER (WHERE 100 * n_up_to >= {p} * n_all) p{p}_bytes"
            for p in PERCENTILES
        ),
        "max(size) AS max_bytes",
    )
