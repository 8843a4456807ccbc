"""Keeping silver and gold current from landings that arrive over time."""
