"""Vintage-curve analytics for installment loan portfolios, on Apache Spark."""

import sys

from pyspark import cloudpickle

from lendcurve.operators.cleaning import LedgerSchemaError
from lendcurve.plans.book import LoanBook, SharedLoanBook
from lendcurve.policy import Policy

__all__ = ["LedgerSchemaError", "LoanBook", "Policy", "SharedLoanBook"]

# Pickle the few functions that run in tasks by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
