"""Reports and derived tables built from a loaded dataset.

The functions take tables with snake_case columns. Loading preserves duplicate records, so each
function selects the columns it needs and then deduplicates rows that share an ``id``.
"""
