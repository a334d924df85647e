"""Analyses, chart datasets and output files for the batch report."""
