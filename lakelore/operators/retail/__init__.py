"""Transactions and customers: enrichment, feed validation, reports, rankings and profiles."""
