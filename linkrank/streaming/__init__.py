"""Structured Streaming jobs over link records, edge-list lines and the run step log.

Every job reads a file stream (a landing folder, or a glob that matches one
table file), keeps its progress in a checkpoint folder under its output folder
and writes one sub-folder per micro-batch id with overwrite semantics, so a
batch replayed after a failure replaces its own output instead of doubling it.
"""
