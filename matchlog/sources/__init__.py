"""Readers and writers: landed inputs, the event log, stored tables and scratch space."""
