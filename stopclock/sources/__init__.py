"""Data sources and storage: feeds, staging, input tables and the warehouse."""
