"""Text predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_bot(c) -> Column:
    """A login marks a bot when it contains ``[bot]`` in any ASCII case:
    ``Lint[BOT]`` is a bot, ``abbot`` and ``ci-bot`` are people."""
    name = F.col(c) if isinstance(c, str) else c
    return F.lower(name).contains("[bot]")
