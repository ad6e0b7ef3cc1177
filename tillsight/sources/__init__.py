"""Readers and writers for deliveries, stored tables, marts and reports."""
