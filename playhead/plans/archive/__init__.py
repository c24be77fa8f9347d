"""Jobs that write, audit, replay and backfill from log archives."""
