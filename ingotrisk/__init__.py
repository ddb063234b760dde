"""Market risk analytics for metal futures on Apache Spark."""

import sys

from pyspark import cloudpickle

from ingotrisk.jobs.database import RiskDatabase
from ingotrisk.jobs.marks import MarkingStore
from ingotrisk.jobs.report import read_report, run_var_report
from ingotrisk.operators.analysis import checked_var, value_at_risk
from ingotrisk.operators.cleaning import prepare_positions, prepare_quotes
from ingotrisk.operators.prices import PriceHistory
from ingotrisk.session import build_session
from ingotrisk.settings import HISTORICAL, PARAMETRIC, TOTAL, VarSettings
from ingotrisk.sources.closes import PriceCloses
from ingotrisk.sources.quote_store import QuoteStore

__all__ = [
    "HISTORICAL",
    "PARAMETRIC",
    "TOTAL",
    "MarkingStore",
    "PriceCloses",
    "PriceHistory",
    "QuoteStore",
    "RiskDatabase",
    "VarSettings",
    "build_session",
    "checked_var",
    "prepare_positions",
    "prepare_quotes",
    "read_report",
    "run_var_report",
    "value_at_risk",
]

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
