"""Readers of the stored tables and flatteners of landed raw payloads."""
