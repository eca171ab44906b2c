"""Inspect the physical plans of the intermediate DataFrames that a job materializes."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tests.support.session import settings


def capture_input_frames(monkeypatch, module, function_name: str) -> list[DataFrame]:
    """Patch a function in ``module`` and return a list that records each call's first argument."""
    captured_dfs = []
    original = getattr(module, function_name)

    def spy(df: DataFrame, *args):
        captured_dfs.append(df)
        return original(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return captured_dfs


def operator_metrics(df: DataFrame, metric: str) -> list[int]:
    """Execute ``df`` and return the value of ``metric`` for each operator that reports it."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    metric_maps = (
        operator.metrics() for operator in _walk_operators(execution.executedPlan())
    )
    return [
        metrics.apply(metric).value()
        for metrics in metric_maps
        if metrics.contains(metric)
    ]


def _walk_operators(plan) -> Iterator:
    yield plan
    for i in range(plan.children().size()):
        yield from _walk_operators(plan.children().apply(i))
