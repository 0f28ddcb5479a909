"""Structured Streaming jobs that keep clean lines, totals, quarantine and
orphan checks current as sales extract files land.

Every job runs from a checkpoint, so a stopped job resumes where it left off;
sinks are exactly-once (the Parquet file sink) or idempotent per micro-batch
(per-batch or per-file folders overwritten on a retry), so a restart or a
replayed file ends in the same rows."""
