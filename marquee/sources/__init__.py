"""Readers for the input tables and the snapshot tables the jobs write."""
