"""Batch jobs over landed tables, and reference SQL that states their results."""
