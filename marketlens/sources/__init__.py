"""Readers and writers for the seven marketplace tables."""
