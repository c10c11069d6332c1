"""Sampling and sketch-based estimates."""
