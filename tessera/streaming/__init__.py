"""Incremental jobs on Structured Streaming: each new input file is taken
once, progress lives in a checkpoint in the shared work root, and a restart
resumes where the last run stopped."""
