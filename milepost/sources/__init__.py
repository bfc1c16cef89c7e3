"""Readers for route tables and text files, and writers for the text layouts."""
