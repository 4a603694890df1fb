"""Readers: stored tables, raw text deliveries and zip archives."""
