"""Detect, store and report anomalous general-ledger postings with Spark."""

from tallywatch.config import Coverage, Run
from tallywatch.operators.ledger import Ledger

__all__ = ["Coverage", "Ledger", "Run"]
