"""Small neural models evaluated with NumPy inside Spark tasks.

Parameters live in one flat float vector so they can be averaged across
tasks, stored as bytes in a table and shipped to executors.
"""
