"""Warehouse tables and data marts."""
