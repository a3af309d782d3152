"""Jobs that modify stored data. Each job is logged and idempotent."""
