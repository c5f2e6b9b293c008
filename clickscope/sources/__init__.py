"""Readers and writers: declared-schema table scans, task decoding and result stores."""
