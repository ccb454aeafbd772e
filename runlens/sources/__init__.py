"""Readers and writers: measurement files, tar archives, the file-time manifest and stored tables."""
