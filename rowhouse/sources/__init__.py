"""Readers for dump files, release files and loaded datasets."""
