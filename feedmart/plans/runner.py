"""Writing a feed's outputs for one or many periods.

A load writes, in order: the raw history partitions of its periods, the
tab-separated stage files of those periods (read back from the written
history, so the plan runs once), the BI history or BI view, and the
spreadsheet exports. Each step is one Spark job over all its periods.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.sources import files
from feedmart.sources.history import PeriodTable

PERIOD = "load_period"


@dataclass
class FeedStore:
    """Where one feed's outputs live, and whether a new dashboard export there is compressed."""

    spark: SparkSession
    root: str
    compressed: bool = False

    @property
    def raw(self) -> PeriodTable:
        return PeriodTable(self.spark, f"{self.root}/raw")

    @property
    def bi(self) -> PeriodTable:
        return PeriodTable(self.spark, f"{self.root}/bi")

    @property
    def stage_path(self) -> str:
        return f"{self.root}/stage"

    @property
    def bi_export_path(self) -> str:
        return f"{self.root}/bi_export"

    @property
    def history_export_path(self) -> str:
        return f"{self.root}/history_export"


def load(
    store: FeedStore,
    stage_rows: DataFrame,
    periods: Sequence[int],
    *,
    bi_own: Callable[[DataFrame], DataFrame] | None = None,
    bi_view: Callable[[DataFrame], DataFrame] | None = None,
    bi_publish: Callable[[DataFrame], DataFrame] | None = None,
    history_view: Callable[[DataFrame], DataFrame] | None = None,
    write_stage_files: bool = True,
    export_history: bool = False,
    publish: bool = True,
    purge: Column | None = None,
) -> None:
    """Write the feed's outputs for ``periods``.

    ``bi_own`` maps stage rows to rows of a separate BI history (replaced
    per period); ``bi_view`` maps the whole raw history to the published
    BI table; ``bi_publish`` restates a separate BI history as a whole
    before it is published, which ``publish=False`` leaves to a later load; ``history_view`` is applied to the raw history before it is
    exported or viewed (a purge or a spreadsheet guard). An export is one CSV in parts by
    period, of which only those that changed are written.
    ``purge`` removes rows failing it from the whole raw history, old
    periods included, rewriting only the periods that hold such rows.
    """
    periods = [int(p) for p in periods]
    store.raw.replace_periods(stage_rows, periods)
    changed = set(periods)
    if purge is not None:
        changed |= set(store.raw.purge(purge, f"{store.root}/_purge/{uuid.uuid4().hex[:12]}"))
    history = store.raw.read()
    written = history.filter(F.col(PERIOD).isin(periods))
    if write_stage_files:
        files.write_stage(written, store.stage_path, partition_by=PERIOD, compressed=True)
    if history_view is not None:
        history = history_view(history)
    if bi_own is not None:
        store.bi.replace_periods(bi_own(written), periods)
        if publish:
            bi = store.bi.read()
            if bi_publish is not None:
                bi = bi_publish(bi)
            files.publish_bi(bi, store.bi_export_path, changed, compressed=store.compressed)
    if bi_view is not None:
        files.publish_bi(bi_view(history), store.bi_export_path, changed, compressed=store.compressed)
    if export_history:
        files.export_periods(history, store.history_export_path, changed)
