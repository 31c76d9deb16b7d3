"""Outputs: hour-keyed files, the relational serving table and document collections."""
