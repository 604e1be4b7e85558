"""Readers and writers: event tables, keyed stores, topic folders."""
