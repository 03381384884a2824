"""Preparing training text: fingerprints, filtering, de-duplication, mixing, packing and storage."""
