"""Semantic layer for the lake: a declarative model, queries against it and verified questions."""
