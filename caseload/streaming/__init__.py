"""Structured Streaming jobs over the log, shift requests and cell edits.

Each job reads its table as a file stream with a checkpoint, so a restart
resumes where the last committed batch ended.  Per-batch side effects are
written as numbered steps or versions keyed by the batch id and skipped
when already committed, which makes a replayed batch harmless.
"""
