"""Data sinks: the warehouse and its table load strategies."""
