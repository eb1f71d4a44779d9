"""Readers for the tables and raw uploads."""
