"""The batch jobs, grouped by subject.

Every job takes a session and the folder of input tables, and returns a DataFrame. A job that
stores something also takes ``output_dir``; without one it uses a new folder on shared storage.
"""
