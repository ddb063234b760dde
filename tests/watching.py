"""See every plan that a job runs, also those hidden behind its checkpoints and writes."""

import logging
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import wraps

from pyspark import SparkContext
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

# Tests run side by side. A local property follows each into the threads that it starts.
_CAPTURE_PROPERTY = "tests.watch"
_UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)"
)


@dataclass
class Watch:
    """The plans of a block's actions, those of them that were checkpointed, and its log records."""

    plans: list[str] = field(default_factory=list)
    checkpointed: list[DataFrame] = field(default_factory=list)
    records: list[logging.LogRecord] = field(default_factory=list)

    def assert_plans_scale(self) -> None:
        """No cross join, no row-by-row Python and no window over a whole table."""
        assert self.plans
        for plan in self.plans:
            assert not re.search(_UNSCALABLE_PLAN_PATTERN, plan), plan

    def scans(self, column: str) -> list[str]:
        """The pushed filters of each file scan that reads a column, given as ``name:type``."""
        found = re.findall(
            r"(PushedFilters: .*\n)?ReadSchema: (.*)", "\n".join(self.plans)
        )
        return [
            filters for filters, schema in found if re.search(f"[<,]{column}", schema)
        ]

    def logged(self, words: str) -> list[logging.LogRecord]:
        """The records whose message has these words."""
        return [record for record in self.records if words in record.getMessage()]


_active_captures: dict[str, Watch] = {}


@contextmanager
def watch(spark: SparkSession) -> Iterator[Watch]:
    """Note what a block runs and logs."""
    name = uuid.uuid4().hex
    _active_captures[name] = Watch()
    spark.sparkContext.setLocalProperty(_CAPTURE_PROPERTY, name)
    try:
        yield _active_captures[name]
    finally:
        del _active_captures[name]


def _get_current_capture() -> Watch | None:
    return _active_captures and _active_captures.get(
        SparkContext.getOrCreate().getLocalProperty(_CAPTURE_PROPERTY)
    )


def _with_plan_capture(action: Callable) -> Callable:
    @wraps(action)
    def noted(target, *arguments, **options):
        if current := _get_current_capture():
            table = target._df if isinstance(target, DataFrameWriter) else target
            explain = table.sparkSession._jvm.PythonSQLUtils.explainString
            current.plans.append(explain(table._jdf.queryExecution(), "formatted"))
            current.checkpointed += [table] * (action.__name__ == "checkpoint")
        return action(target, *arguments, **options)

    return noted


class _LogCaptureHandler(logging.Handler):
    def emit(self, record: logging.LogRecord) -> None:
        if current := _get_current_capture():
            current.records.append(record)


for _name in (
    "checkpoint",
    "collect",
    "count",
    "isEmpty",
    "toArrow",
    "toLocalIterator",
):
    setattr(DataFrame, _name, _with_plan_capture(getattr(DataFrame, _name)))
for _name in ("save", "parquet", "csv"):
    setattr(DataFrameWriter, _name, _with_plan_capture(getattr(DataFrameWriter, _name)))
logging.getLogger("ingotrisk").addHandler(_LogCaptureHandler())
logging.getLogger("ingotrisk").setLevel(logging.INFO)
