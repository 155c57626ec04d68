"""Composable DataFrame operators: typing, deduplication, quality rules,
features, dense ids, assertions and metrics."""
