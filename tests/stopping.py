"""Fault injection that simulates a driver failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from accountlens import TableStore


@contextmanager
def stopped_after_writing(table: str, times: int = 1) -> Iterator[None]:
    """Inject and expect a failure after `times` writes to tables whose names start with `table`."""
    writes = []

    def inject_failure(write):
        def write_then_fail(store, name, *args):
            result = write(store, name, *args)
            if name.startswith(table):
                writes.append(name)
                if len(writes) == times:
                    raise RuntimeError("stopped for the test")
            return result

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        for method in ("append", "replace", "replace_partitions"):
            patch.setattr(
                TableStore, method, inject_failure(getattr(TableStore, method))
            )
        yield
