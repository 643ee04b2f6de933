"""Multi-step jobs that modify tables. Each is safe to rerun after an interruption."""
