"""Connectors: CSV extracts, landing lines and warehouse tables."""
