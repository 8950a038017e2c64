"""loupe: product analytics on Spark.

Plain functions from DataFrame to DataFrame for loading and cleaning tables,
exploratory statistics, business metrics (DAU, conversion, order value, LTV,
retention) and A/B-test design, monitoring and evaluation. Domain jobs that
bind these operators to concrete tables live in :mod:`loupe.plans` and
:mod:`loupe.streaming`.
"""

from loupe.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
