"""Readers and writers: the vendor bar feed, reference tables, stage tables and CSV views."""
