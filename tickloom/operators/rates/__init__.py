"""Operators for the exchange-rate feed and its hourly and daily tables.

Windows are partitioned by currency pair, but only after aggregating to one row per hour or day.
Window size is therefore bounded by the time range, regardless of polling frequency.
"""
