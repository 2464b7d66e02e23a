"""Readers that turn tables, CSV exports, saved API responses and JSON files into typed rows."""
