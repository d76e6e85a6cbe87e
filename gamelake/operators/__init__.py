"""DataFrame -> DataFrame operators: flattening, months, merges and reports."""
