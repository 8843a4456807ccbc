"""Readers for the landing zone and the fetch log."""
