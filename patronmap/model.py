"""Fitted models. They hold parameters only, so their size doesn't depend on the data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from patronmap.errors import DataError

Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]


@dataclass(frozen=True)
class PcaModel:
    """A fitted PCA model with loadings ``rotation[feature][component]``. Only the first ``n_components`` are used."""

    feature_cols: tuple[str, ...]
    center: Vector
    scale: Vector
    sdev: Vector
    rotation: Matrix
    n_components: int

    def __post_init__(self) -> None:
        if (
            not len(self.feature_cols)
            == len(self.center)
            == len(self.scale)
            == len(self.rotation)
        ):
            raise DataError(
                "A model needs a center, a scale and a row of the rotation for every feature"
            )
        if any(len(row) < self.n_components for row in self.rotation):
            raise DataError("A model's rotation has fewer components than it uses")

    @property
    def score_columns(self) -> list[str]:
        return [f"pc{component}" for component in range(1, self.n_components + 1)]


class Provenance(NamedTuple):
    """A model's preprocessing steps and usage caveats."""

    log_transform: bool
    pca_center: bool
    pca_scale: bool
    winsor_rule: str
    notes: tuple[str, ...]


@dataclass(frozen=True)
class SegmentationModel:
    """The parameters needed to assign customers to segments without the training data.

    ``labels`` holds the segment letter for each centroid in ``centers``. ``winsor_cap`` and ``snapshot`` record how
    the training features were built. The fields from ``snapshot`` onward are training metadata only.
    """

    version: str
    created_at: datetime
    training_rows: int
    pca: PcaModel
    centers: Matrix
    labels: tuple[str, ...]
    personas: Mapping[str, str]
    monetary_source: str
    winsor_cap: float
    snapshot: datetime | None = None
    cluster_source: str | None = None
    diagnostics: Mapping[str, Vector] = field(default_factory=dict)
    winsor_quantile: float | None = None

    def __post_init__(self) -> None:
        if not self.centers or len(self.centers) != len(self.labels):
            raise DataError(
                f"Model {self.version} needs at least one centre, and a label for each"
            )
        if any(len(center) != self.pca.n_components for center in self.centers):
            raise DataError(
                f"The centres of model {self.version} don't match its number of components"
            )

    @property
    def provenance(self) -> Provenance:
        """Preprocessing steps and caveats, derived from the model parameters so the two stay consistent."""
        cap_note = (
            ""
            if self.winsor_quantile is None
            else f", the {self.winsor_quantile:g} quantile in training"
        )
        winsor_rule = f"avg_unit_price is capped at {self.winsor_cap:g}{cap_note}."
        spend_note = (
            "is net of returns, and can be negative"
            if self.monetary_source == "net"
            else "ignores returns"
        )
        notes = (
            f"Fitted on {self.training_rows:,} customers. Spend {spend_note}.",
            winsor_rule,
            "Features must be built as in training, over a period of similar length.",
            "Segments describe behaviour, not its causes, and customers near a boundary may change sides.",
        )
        uses_log = any(name.startswith("log_") for name in self.pca.feature_cols)
        return Provenance(
            uses_log,
            any(self.pca.center),
            any(s != 1 for s in self.pca.scale),
            winsor_rule,
            notes,
        )
