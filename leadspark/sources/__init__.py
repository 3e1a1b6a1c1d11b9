"""Typed reads and writes of the stored tables and command logs."""
