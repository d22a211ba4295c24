"""Incrementally updated tables. Runs are idempotent and can be retried after a failure at any point."""
