"""Composable DataFrame operators, compatible with ``df.transform``."""
