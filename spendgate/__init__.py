"""Spark-native LLM usage metering and budget enforcement.

The library prices a log of model requests per user, keeps per-user spend
snapshots, checks them against daily, weekly and monthly dollar budgets,
raises and expires warnings with an audit trail, reports usage, and
attributes client telemetry to users through their sessions.  Every
operator is a ``DataFrame -> DataFrame`` transformation that answers for
all users at once; the jobs in :mod:`spendgate.plans` and
:mod:`spendgate.streaming` wire them to storage.
"""

__version__ = "0.1.0"
