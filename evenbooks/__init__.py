"""Ledger, subledger and bank reconciliation on Apache Spark."""

from evenbooks.session import build_session
from evenbooks.settings import Settings

__all__ = ["Settings", "build_session"]
