"""Readers and writers: typed input tables, boundary layers, scenario folders and report sinks."""
