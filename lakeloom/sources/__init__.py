"""Readers and writers: feed tables, landing files, CSV, JSON and other formats."""
