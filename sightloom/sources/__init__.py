"""Readers and writers for tables, directory trees, text files and models."""
