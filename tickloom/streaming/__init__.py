"""Structured Streaming jobs. Each function starts a query and returns it.

By default a query processes the available files and then stops, which suits scheduled runs. Given
a trigger interval `every`, such as "1 minute", it keeps running. Either way it resumes from its
checkpoint.
"""
