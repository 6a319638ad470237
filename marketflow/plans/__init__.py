"""Read-only reports and analyses over the store and the lake."""
