"""Capture and inspect the query plan of every action in a job, including intermediate ones."""

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from unittest import mock

from pyspark.sql.classic.dataframe import DataFrame

from tests.support.frames import plan


@contextmanager
def recorded_steps() -> Iterator[list[str]]:
    """Capture the plan of each DataFrame that is written, checkpointed, counted or collected, in any thread."""
    plans: list[str] = []

    def wrap_action(action):
        def wrapper(df, *args, **kwargs):
            plans.append(plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        patches.enter_context(
            mock.patch.object(
                DataFrame, "write", property(wrap_action(DataFrame.write.fget))
            )
        )
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patches.enter_context(
                mock.patch.object(
                    DataFrame, name, wrap_action(getattr(DataFrame, name))
                )
            )
        yield plans


def get_exchange_columns(plans: list[str]) -> set[str]:
    """Return the names of the columns shuffled or broadcast by any of the plans."""
    inputs = re.findall(
        r"^\(\d+\) \w*Exchange\nInput \[\d+\]: (.*)$", "\n".join(plans), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))


def pairs_all_rows(step: str) -> bool:
    return "CartesianProduct" in step or "NestedLoopJoin" in step
