"""Structured Streaming jobs.

Each job reads a table's directory as a file stream, processes the available data and returns the
stored result. Rerunning with the same ``out_dir`` resumes from the checkpoint. Set ``every`` to a
trigger interval (for example ``"1 minute"``) to keep the job running.
"""
