"""Readers and writers for sequence exports, feature sets, models and results."""
