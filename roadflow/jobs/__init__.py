"""Jobs that modify stored tables. Each is idempotent and safe to rerun after an interruption."""
