"""Readers for hospital extracts, CSV drops, registry responses and source databases."""
