"""Readers and writers: review tables, the raw literal feed, reports and models."""
