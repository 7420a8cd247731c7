"""Readers of landed inputs and writers of tables and extracts."""
