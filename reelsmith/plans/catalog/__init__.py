"""Jobs that clean, validate and repair the catalog source and apply incremental updates to it."""
