"""Preparation of text for language-model training: scans, filters, deduplication, archives and packing."""
