"""Readers and writers: delivered batch rows, lookup tables, snapshots, feeds."""
