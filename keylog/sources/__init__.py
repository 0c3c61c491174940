"""Readers for keyed logs and line files, in batch and as streams."""
