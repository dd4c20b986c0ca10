"""Run parameters: cutoff grid, window lengths, label thresholds and ranking settings."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class CutoffGrid:
    """Regular grid of cutoff dates: ``start + step_days * k`` for ``k = 0 .. count - 1``."""

    start: dt.date = dt.date(2025, 2, 24)
    step_days: int = 28
    count: int = 17

    def dates(self) -> list[dt.date]:
        return [self.start + dt.timedelta(days=self.step_days * k) for k in range(self.count)]

    @staticmethod
    def single(day: dt.date) -> "CutoffGrid":
        return CutoffGrid(start=day, step_days=1, count=1)


@dataclass(frozen=True)
class WindowSpec:
    """Window lengths in whole days around a cutoff T.

    lookback [T-lookback, T], recent [T-recent, T], baseline [T-lookback, T-recent-1],
    future [T+1, T+horizon].
    """

    lookback_days: int = 28
    recent_days: int = 14
    horizon_days: int = 28


@dataclass(frozen=True)
class LabelParams:
    min_impressions: int = 100
    min_clicks: int = 10
    min_active_days: int = 14
    min_future_active_days: int = 14
    click_drop: float = 0.20
    position_drop: float = 2.0


@dataclass(frozen=True)
class RankParams:
    traffic_weight: float = 0.6
    decay_weight: float = 0.4
    k_values: tuple[int, ...] = (10, 25, 50, 100)
    queue_size: int = 50


@dataclass(frozen=True)
class SplitParams:
    train_ratio: float = 0.6
    validation_ratio: float = 0.2
    grouped_test_ratio: float = 0.2
    seed: int = 42
    n_folds: int = 5


@dataclass(frozen=True)
class RunParams:
    grid: CutoffGrid = field(default_factory=CutoffGrid)
    windows: WindowSpec = field(default_factory=WindowSpec)
    labels: LabelParams = field(default_factory=LabelParams)
    rank: RankParams = field(default_factory=RankParams)
    split: SplitParams = field(default_factory=SplitParams)
    queue_cutoff: dt.date = dt.date(2026, 5, 18)


DEFAULT = RunParams()
