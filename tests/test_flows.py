"""Net flows computed from the profit transfers within a ring."""

from tests.compare import assert_rows_equal
from tests.rows import frame
from tickloom.operators.network.flows import compute_net_flows

TRANSFERS_SCHEMA = "login1 long, login2 long, transferred_cents long, receiver long"


def test_net_flows_pass_through_intermediaries_and_cancel_in_cycles(spark):
    chain = [(1, 2, 100, 2), (2, 3, 75, 3), (3, 4, 0, None)]
    cycle = [(5, 6, 40, 6), (6, 7, 40, 7), (5, 7, 40, 5)]
    assert_rows_equal(
        compute_net_flows(frame(spark, chain + cycle, TRANSFERS_SCHEMA)),
        [
            (1, 1, 4, 0, 100, -100, 0.0),
            (2, 1, 4, 100, 75, 25, 0.25),
            (3, 1, 4, 75, 0, 75, 0.75),
            (4, 1, 4, 0, 0, 0, 0.0),
            *((login, 5, 3, 40, 40, 0, None) for login in (5, 6, 7)),
        ],
    )
