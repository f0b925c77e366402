"""Batch jobs that write data: publishing, loading, compaction, repair and map exports."""
