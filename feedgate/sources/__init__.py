"""Readers for landed files, zones, configuration and catalog tables."""
