"""Reusable column expressions: time axes, binning, distances, join helpers."""
