"""Readers for feeds, stored tables and the delivery stream."""
