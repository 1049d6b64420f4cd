"""Operators for prompting, retrieval-augmented generation (RAG) and conversations."""
