"""Inputs and outputs: landed feed tables, export-file readers and report bundles."""
