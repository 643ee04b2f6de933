"""Executor-side helpers for individual HTML pages and workbooks. Spark has no reader for either format."""
