"""Composed jobs: the engine run and the named queries over input tables."""

from flowlens.plans.engine import FlowRun

__all__ = ["FlowRun"]
