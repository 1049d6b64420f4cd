"""Readers, writers and stores. Every location is a Hadoop URI or path given by the caller."""
