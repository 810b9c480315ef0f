"""Whole jobs composed from the operators: crawling, mirroring, resuming and
retrying, plus job entry points that read the stored tables of a folder."""
