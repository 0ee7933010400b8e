"""Readers, schema checks and writers for the rental tables."""
