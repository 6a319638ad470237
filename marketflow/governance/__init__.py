"""Role-based column masking for the lake."""
