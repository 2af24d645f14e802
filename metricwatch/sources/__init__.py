"""Readers and writers for input tables, server responses, collection run CSVs, result tables and models."""
