"""The batch jobs.

Each public function takes a session and the folder of the input tables and returns its result.
Those that also write tables take an `out_dir`, by default a new folder in the shared one.
"""
