"""Citizen-level reports across all four systems."""
