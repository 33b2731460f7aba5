"""Reading, loading, exporting and storing tables."""
