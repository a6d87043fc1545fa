"""Readers and writers for the archive's inputs and outputs."""
