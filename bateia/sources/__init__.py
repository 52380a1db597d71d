"""Readers for uploaded files and writers for catalog tables."""
