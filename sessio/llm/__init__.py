"""Preparation of training text: mixing, deduplication, filters, chat formatting and packing."""
