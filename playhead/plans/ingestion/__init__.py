"""Jobs that turn the raw log into clean events and report on its contents."""
