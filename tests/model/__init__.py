"""Brute-force, row-by-row reference implementations of the jobs in plain Python.

Each function is named after the job it models. It takes the tables as lists of dicts in input
order and yields the job's expected output rows. No code is shared with the library.
"""
