"""Stopping a job at the worst moments: with files written, just before or just after a commit."""

from collections.abc import Callable
from unittest import mock

from pyspark.errors import StreamingQueryException

from tickloom.sources.table import Table


class SimulatedStop(Exception):
    pass


def run_with_stops(job: Callable[[], object]) -> int:
    """Restart `job` until it ends, stopping it once before and once after each table's commit.

    Returns the number of stops.
    """
    publish, stops = Table._publish, set()

    def stop_once(point: tuple) -> None:
        if point not in stops:
            stops.add(point)
            raise SimulatedStop

    def interrupted(table: Table, commit, **options) -> None:
        stop_once((table.location.path, "before"))
        publish(table, commit, **options)
        stop_once((table.location.path, "after"))

    with mock.patch.object(Table, "_publish", interrupted):
        while True:
            try:
                job()
                return len(stops)
            except SimulatedStop:
                pass
            except StreamingQueryException as error:
                if SimulatedStop.__name__ not in str(error):
                    raise
