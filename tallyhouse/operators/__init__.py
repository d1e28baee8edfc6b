"""Composable DataFrame operators: staging, dimensions, reports, quality checks."""
