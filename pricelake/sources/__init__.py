"""Readers and writers for the tracker's tables, lake and marts."""
