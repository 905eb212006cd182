"""Preparation of training text: scans, deduplication, quality, packing and token files."""
