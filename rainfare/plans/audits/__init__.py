"""Audit queries for trips, observations and the collector."""
