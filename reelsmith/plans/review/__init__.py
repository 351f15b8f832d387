"""Pre-load data quality review: profiling of all three sources and the persisted report."""
