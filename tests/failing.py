"""Fault injection helpers for interrupting a job at a given step and failing its tasks."""

from collections.abc import Callable
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame


def inject_failure(
    target_class: type,
    method_name: str,
    only_if: Callable[[object], bool] = lambda _: True,
    after: bool = False,
):
    """Return a context manager that patches a method to raise `InterruptedError`, running it first if `after` is set."""
    original_method = getattr(target_class, method_name)

    def failing_method(self, *args, **kwargs):
        if not only_if(self):
            return original_method(self, *args, **kwargs)
        if after:
            original_method(self, *args, **kwargs)
        raise InterruptedError(f"stopped at {method_name}")

    return patch.object(target_class, method_name, failing_method)


def named(name: str) -> Callable[[object], bool]:
    """Return an `only_if` predicate that matches a table by name."""
    return lambda table: table.name == name


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(fail_once, df.schema)
