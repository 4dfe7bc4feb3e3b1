"""Operators for the MT4 and MT5 trade logs."""
