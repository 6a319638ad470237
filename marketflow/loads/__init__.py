"""Batch loads from landed pages into the keyed store, and the load log that tracks them."""
