"""Folder layout of one deployment: where each layer and checkpoint lives."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerlake.session import new_run_root

GOLD_TABLES = [
    "budget_summary",
    "month_over_month",
    "top_accounts",
    "profit_center_breakdown",
    "silver_anomalies",
    "quality_kpi",
]


@dataclass(frozen=True)
class Layout:
    """Layer folders under one root (a shared, cluster-visible folder)."""

    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing(self) -> str:
        return self._p("landing")

    @property
    def bronze(self) -> str:
        return self._p("bronze")

    @property
    def silver(self) -> str:
        return self._p("silver")

    @property
    def rejects(self) -> str:
        return self._p("rejects")

    @property
    def routes(self) -> str:
        return self._p("routes")

    def gold(self, name: str) -> str:
        return self._p("gold", name)

    def table(self, name: str) -> str:
        return self._p("tables", name)

    def checkpoint(self, name: str) -> str:
        return self._p("_checkpoints", name)


def layout_for(spark: SparkSession, root: str | None, name: str) -> Layout:
    """The given root, or a fresh folder under the session's shared folder."""
    return Layout(root or new_run_root(spark, name))
