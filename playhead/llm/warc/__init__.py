"""WARC archiving and fixity auditing."""
