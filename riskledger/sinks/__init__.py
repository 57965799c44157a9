"""Table writes: overwrite with schema enforcement, schema replacement or
merge, partitioned full loads and single-period replacement."""
