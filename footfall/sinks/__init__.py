"""Sinks for tables, the warehouse that groups them, and dead-letter storage."""
