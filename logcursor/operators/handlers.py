"""Python record handlers run per log partition, in offset order, on the executors.

A handler is a small stateful object: ``init`` may veto the partition,
``handle`` sees each record in offset order and says whether to go on, and
``release`` cleans up exactly once — after a veto, after a stop, at the end of
the partition's input, or when ``handle`` fails. State lasts one partition of
one input (one batch when used inside a stream runner).

The handler runs inside a Python table function over the records partitioned
by ``(topic, partition)`` and ordered by offset: rows stream through one at a
time (nothing is collected), and a stop skips the rest of that partition only.
Ordered handling is sequential per log partition by nature; prefer built-in
expressions (``operators.sequence``) where the logic is a running aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import SkipRestOfInputTableException, udtf
from pyspark.sql.types import StructType

from logcursor.schema import PARTITION_KEY


class RecordHandler:
    """Base handler: accepts every partition and every record, emits nothing."""

    def init(self, topic: str, partition: int) -> bool:
        """Set up for a partition; return False to veto it (no record is handled)."""
        return True

    def handle(self, record: Row) -> tuple[Iterable[tuple], bool]:
        """Handle one record; return the rows to emit and whether to continue."""
        return (), True

    def release(self) -> None:
        """Clean up; called once per partition."""


def run_record_handler(
    records: DataFrame, make_handler: Callable[[], RecordHandler], output_schema: str
) -> DataFrame:
    """Run a fresh handler from ``make_handler`` over each log partition of ``records``.

    ``records`` needs ``topic``, ``partition`` and ``offset`` (one row per
    record); ``output_schema`` is a DDL string for the emitted rows.
    """

    class PartitionHandler:
        def __init__(self):
            self.handler = None
            self.released = False

        def _release(self):
            if self.handler is not None and not self.released:
                self.released = True
                self.handler.release()

        def eval(self, row: Row):
            if self.handler is None:
                self.handler = make_handler()
                if not self.handler.init(row["topic"], row["partition"]):
                    self._release()
                    raise SkipRestOfInputTableException()
            try:
                out, go_on = self.handler.handle(row)
                out = list(out)
            except SkipRestOfInputTableException:
                raise
            except Exception:
                self._release()
                raise
            yield from out
            if not go_on:
                self._release()
                raise SkipRestOfInputTableException()

        def terminate(self):
            self._release()
            yield from ()

    fn = udtf(PartitionHandler, returnType=output_schema)
    return fn(records.asTable().partitionBy(*PARTITION_KEY).orderBy("offset"))


#: Rows that a partition function's results are handed on in.
OUTPUT_ROWS = 10_000


def apply_in_order(records: DataFrame, fn: Callable[[Iterator], Iterable[tuple]], output: StructType) -> DataFrame:
    """Call ``fn`` once per log partition of ``records`` and return the rows it gives.

    ``fn`` gets an iterator over the partition's records in offset order, each
    with the columns of ``records`` as attributes, and may stop before its end.
    Records stream through; a partition is never held in memory as a whole.
    """
    names = output.fieldNames()

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(b.itertuples(index=False, name="Record") for b in batches)
        results = chain.from_iterable(fn(own) for _, own in groupby(rows, key=lambda r: (r.topic, r.partition)))
        while part := list(islice(results, OUTPUT_ROWS)):
            yield pd.DataFrame(part, columns=names, dtype=object)

    ordered = records.repartition(*PARTITION_KEY).sortWithinPartitions(*PARTITION_KEY, "offset")
    return ordered.mapInPandas(work, output)
