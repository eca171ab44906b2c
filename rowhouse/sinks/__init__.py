"""Writers for tables, exports and quarantines. Outputs become visible only once fully written."""
