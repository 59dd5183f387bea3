"""Wardbook: load, reshape, query and reconcile hospital records with Apache Spark."""

from wardbook.session import build_session
from wardbook.sources.store import Store

__all__ = ["Store", "build_session"]
