"""End-to-end batch jobs. Each is idempotent and can be safely rerun after an interruption."""
