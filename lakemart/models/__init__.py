"""Warehouse models, from typed staging tables to marts, implemented as DataFrame transformations."""
