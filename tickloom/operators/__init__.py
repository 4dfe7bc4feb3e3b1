"""DataFrame transformations.

`trades`, `rates` and `network` contain the business logic. `joins` and `ordered` provide helpers
that handle data skew when one account, symbol or bucket dominates.
"""
