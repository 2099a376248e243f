"""Incremental jobs over Parquet files in a landing folder.

Each job processes all available files and returns its current output table, or runs continuously
if `poll_seconds` is set. Progress and state are checkpointed in the output folder, so the next call
resumes from there, even after a crash. No watermark is set, so results stay exact regardless of
how late data arrives.
"""
