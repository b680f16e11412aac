"""Preparation of training text: filtering, deduplication, mixing, scoring, extraction, packing.

Each module holds one operator with its own general interface; ``queries`` applies them to the
stored tables. Words are runs of characters other than the ASCII space, tab and line breaks.
"""
