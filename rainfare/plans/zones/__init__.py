"""Demand, revenue and flows by zone and route."""
