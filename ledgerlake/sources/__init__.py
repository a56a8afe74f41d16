"""Readers and writers: export files, stored layers."""
