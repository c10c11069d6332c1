"""Data sources and sinks: landing areas, warehouse tables and databases."""
