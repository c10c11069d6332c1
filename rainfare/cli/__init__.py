"""Command-line interface: `python -m rainfare <command>`. Scheduling and retries are left to the caller."""

from rainfare.cli.parser import main

__all__ = ["main"]
