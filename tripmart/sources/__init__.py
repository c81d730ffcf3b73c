"""Readers, discovery of source files, the table store and exports."""
