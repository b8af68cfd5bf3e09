"""Readers: staging change logs, raw text files and file provenance."""
