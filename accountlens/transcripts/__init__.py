"""Load, parse, tag and search sales call transcripts, and link them to accounts."""
