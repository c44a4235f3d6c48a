"""Readers and writers: the panel tables, saved splits, sequences and weights."""
