"""Run configuration: paths, parameters and seeds, with defaults and TOML loading."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any

from patronmap.errors import SettingsError

# Non-product stock codes: postage, discounts, fees and manual adjustments.
NON_PRODUCT_CODES = (
    "POST",
    "D",
    "C2",
    "M",
    "BANK CHARGES",
    "AMAZONFEE",
    "DOT",
    "CRUK",
    "PADS",
    "B",
)

# Customer features used to fit the segmentation model.
LOGGED_MODEL_FEATURES = (
    "log_recency",
    "log_frequency",
    "log_net_monetary",
    "log_unique_products",
    "log_avg_order_value",
)
MODEL_FEATURES = (*LOGGED_MODEL_FEATURES, "avg_unit_price_winsor", "tenure_days")

# Segment display names: by value for models and the final report, by buying style for campaigns.
VALUE_PERSONAS = {
    "A": "Loyal high-value",
    "B": "Developing mid-value",
    "C": "Lapsed one-time",
}
CAMPAIGN_PERSONAS = {
    "A": "Wholesale-leaning regulars",
    "B": "Engaged retail",
    "C": "Lapsed / one-time",
}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class Paths:
    """Input directory, output directory and output format."""

    input_dir: str = ""
    output_dir: str = ""
    output_format: str = "parquet"

    def __post_init__(self) -> None:
        _require(
            self.output_format in ("parquet", "csv"),
            "output_format must be 'parquet' or 'csv'",
        )


@dataclass(frozen=True)
class CleaningRules:
    """Rules for classifying raw invoice lines."""

    non_product_codes: tuple[str, ...] = NON_PRODUCT_CODES
    cancellation_prefix: str = "C"
    unknown_description: str = "Unknown Product"


@dataclass(frozen=True)
class FeatureSettings:
    """Model feature columns and the quantile at which the unit price is winsorized."""

    columns: tuple[str, ...] = MODEL_FEATURES
    monetary_source: str = "net"
    winsor_quantile: float = 0.99

    def __post_init__(self) -> None:
        _require(
            self.monetary_source in ("net", "gross"),
            "monetary_source must be 'net' or 'gross'",
        )
        _require(
            0 <= self.winsor_quantile <= 1, "winsor_quantile must lie between 0 and 1"
        )

    @property
    def model_columns(self) -> tuple[str, ...]:
        """``columns``, with net spend replaced by gross spend when ``monetary_source`` is 'gross'."""
        monetary_column = f"log_{self.monetary_source}_monetary"
        return tuple(
            monetary_column if name == "log_net_monetary" else name
            for name in self.columns
        )


@dataclass(frozen=True)
class PcaSettings:
    """PCA settings. Retains the fewest components that reach ``variance_target``, but at least ``min_components``."""

    min_components: int = 3
    variance_target: float = 0.80
    center: bool = True
    scale: bool = True

    def __post_init__(self) -> None:
        _require(self.min_components >= 1, "min_components must be at least 1")
        _require(
            0 < self.variance_target <= 1,
            "variance_target must lie above 0 and at most at 1",
        )


@dataclass(frozen=True)
class ClusterSettings:
    """Settings for clustering and cluster diagnostics.

    ``max_cells`` caps the size of the summary used for k-means restarts and Ward linkage; the summary is lossless
    up to that many customers. K-means has converged once a full pass reassigns at most ``settled_share`` of the
    customers. Diagnostics evaluate every k up to ``max_k``, or only ``k_values`` if set.
    """

    k: int = 3
    max_k: int = 10
    k_values: tuple[int, ...] = ()
    seed: int = 1
    starts: int = 50
    max_iterations: int = 100
    settled_share: float = 0.0025
    max_cells: int = 2000
    label_source: str = "kmeans"
    resamples: int = 50
    jaccard_unstable: float = 0.60
    jaccard_stable: float = 0.75
    jaccard_highly_stable: float = 0.85
    gap_sets: int = 50

    def __post_init__(self) -> None:
        _require(2 <= self.k <= self.max_k, "k must lie between 2 and max_k")
        _require(
            self.max_cells >= 10 * self.max_k,
            "max_cells must be at least ten times max_k",
        )
        _require(
            self.label_source in ("kmeans", "hclust"),
            "label_source must be 'kmeans' or 'hclust'",
        )
        _require(
            min(self.starts, self.max_iterations, self.resamples) >= 1,
            "starts, iterations and resamples must be at least 1",
        )
        _require(self.seed >= 0, "seed must not be negative")
        _require(self.gap_sets >= 2, "gap_sets must be at least 2")
        _require(
            all(1 <= k <= self.max_k for k in self.k_values),
            "k_values must lie between 1 and max_k",
        )

    @property
    def tried_ks(self) -> list[int]:
        """Candidate values of k for the diagnostics. Always includes 1, 2 and the fitted k."""
        return sorted({1, 2, self.k, *(self.k_values or range(1, self.max_k + 1))})


@dataclass(frozen=True)
class TreeSettings:
    """Limits for the decision tree that explains the segments.

    A subtree is pruned unless its splits, on average, each reduce the error by ``complexity`` times the root error.
    """

    max_depth: int = 4
    min_leaf: int = 50
    complexity: float = 0.01


@dataclass(frozen=True)
class ReportSettings:
    """Report-only settings. ``bulk_codes`` lists products whose one-off orders distort rankings."""

    sample_size: int = 1000
    trend_span: float = 0.2
    resamples: int = 100
    bulk_codes: tuple[str, ...] = ("23843",)
    personas: Mapping[str, str] = field(default_factory=CAMPAIGN_PERSONAS.copy)


@dataclass(frozen=True)
class StreamSettings:
    """Settings for the streaming jobs.

    If ``trigger_seconds`` is 0, a job processes the available data and stops. Otherwise it polls for new files at
    that interval. Every ``compact_every`` batches, a live table is written as a full snapshot instead of a delta.
    """

    trigger_seconds: int = 0
    max_files_per_batch: int = 10_000
    compact_every: int = 20

    def __post_init__(self) -> None:
        _require(self.compact_every >= 1, "compact_every must be at least 1")


@dataclass(frozen=True)
class Settings:
    """Top-level run configuration. Each nested dataclass maps to a section of the TOML file."""

    model_version: str = "1.0.0"
    personas: Mapping[str, str] = field(default_factory=VALUE_PERSONAS.copy)
    paths: Paths = Paths()
    cleaning: CleaningRules = CleaningRules()
    features: FeatureSettings = FeatureSettings()
    pca: PcaSettings = PcaSettings()
    clustering: ClusterSettings = ClusterSettings()
    tree: TreeSettings = TreeSettings()
    reports: ReportSettings = ReportSettings()
    streams: StreamSettings = StreamSettings()


DEFAULTS = Settings()


def load_settings(path: str) -> Settings:
    """Load settings from a TOML file. Omitted keys keep their defaults; unknown keys raise ``SettingsError``."""
    with open(path, "rb") as file:
        return _apply_overrides(DEFAULTS, tomllib.load(file))


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = sorted(
        set(overrides) - {section_field.name for section_field in fields(section)}
    )
    _require(not unknown_keys, f"Unknown settings: {', '.join(unknown_keys)}")
    changes = {}
    for name, value in overrides.items():
        if is_dataclass(getattr(section, name)):
            changes[name] = _apply_overrides(getattr(section, name), value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **changes)
