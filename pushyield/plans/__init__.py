"""End-to-end plans: the allocation run, backfills, incremental refresh."""
