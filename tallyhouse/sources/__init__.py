"""Data sources and sinks: raw tables, the landing directory, the warehouse and shared scratch space."""
