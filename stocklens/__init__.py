"""Inventory and replenishment analytics on Apache Spark."""

from stocklens.session import build_session
from stocklens.settings import Period, Settings

__all__ = ["Period", "Settings", "build_session"]
