"""Spark jobs that clean, route, reconcile, mask and report on medical insurance claims."""

from claimflow.session import build_session
from claimflow.sources.scratch import Result
from claimflow.sources.warehouse import Warehouse

__all__ = ["Result", "Warehouse", "build_session"]
