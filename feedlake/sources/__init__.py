"""Readers for captured frames, collector logs, segment archives and configuration tables."""

from feedlake.sources.tables import read_table, frame_scan, log_scan

__all__ = ["read_table", "frame_scan", "log_scan"]
