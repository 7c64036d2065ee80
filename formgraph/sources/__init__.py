"""Readers, the result-table store and the diagram file exporter."""
