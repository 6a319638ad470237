"""Readers and writers for landed API pages, message topics and warehouse tables."""
