"""Operators for preparing text corpora: screening, deduplication, mixing, packing, search."""
