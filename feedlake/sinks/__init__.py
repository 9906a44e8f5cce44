"""Table writers: partitioned appends, keyed merges, and tables that change in whole steps."""
from feedlake.sinks.tables import append_new, merge_frames

__all__ = ["append_new", "merge_frames"]
