"""Structured Streaming jobs that keep tables up to date between nightly runs.

Data can arrive arbitrarily late and must not be dropped, so no job sets a watermark. To avoid
unbounded state store growth, state that scales with traffic (sessions, devices, deduplication keys)
is persisted in date-partitioned tables. Each micro-batch only appends to those tables and looks up
only its own keys, so its cost is proportional to its size. All sinks are idempotent.
"""
