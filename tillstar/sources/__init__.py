"""Readers and writers for input tables, CSV exports, output tables and scratch space."""
