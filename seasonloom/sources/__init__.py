"""Readers for input tables, CSV files and workbooks, and storage for result tables."""
