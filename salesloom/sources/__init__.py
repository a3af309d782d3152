"""Readers and writers for source sheets, the inbox, warehouse tables, CSV exports and SQL databases."""
