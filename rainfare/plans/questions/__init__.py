"""The recurring analytics report."""
