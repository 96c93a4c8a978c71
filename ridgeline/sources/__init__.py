"""Table schemas, raw readers, delimited-text parsing and versioned storage."""
