"""Readers, parsers and sinks for the raw inputs: text lines, CSV, JSON, feature files and vector files."""
