"""Jobs that load the catalog from its change log and check plays against it."""
