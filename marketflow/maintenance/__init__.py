"""Maintenance jobs: installing, backing up, pausing, compacting and repairing tables."""
