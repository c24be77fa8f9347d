"""View counts: all-time totals, lookups and trending windows."""
