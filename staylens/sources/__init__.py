"""Readers and writers of the programme's tables."""
