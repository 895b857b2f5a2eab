"""Readers and writers: stored tables, landed quote files, the master file and reports."""
