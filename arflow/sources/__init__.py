"""Readers and writers: typed source tables, delimited and fixed-width text, the master store."""
