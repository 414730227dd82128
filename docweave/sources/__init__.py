"""Readers for the source tables and the side inputs of the document pipeline."""
