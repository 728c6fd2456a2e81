"""Readers and writers: landed records and pages, the store, report export."""
