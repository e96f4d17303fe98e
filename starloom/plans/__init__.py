"""Warehouse models, load jobs and named queries composed from the operators."""
