"""Registry of the detectors that run during a refresh."""

from collections.abc import Iterable, Mapping
from dataclasses import fields
from typing import Any

from shelfgap.detectors.attribute_mix_drift import AttributeMixDrift
from shelfgap.detectors.base import Detector
from shelfgap.detectors.binding_cap import BindingCap
from shelfgap.detectors.category_regression import CategoryRegression
from shelfgap.detectors.dc_stock_gap import DcStockGap
from shelfgap.detectors.hold_heavy import HoldHeavy
from shelfgap.detectors.size_mix_drift import SizeMixDrift
from shelfgap.detectors.stalled_despatch import StalledDespatch
from shelfgap.detectors.store_starvation import StoreStarvation
from shelfgap.detectors.unallocated_demand import UnallocatedDemand

DETECTORS = {
    detector.rule_id: detector
    for detector in (
        UnallocatedDemand,
        SizeMixDrift,
        AttributeMixDrift,
        BindingCap,
        DcStockGap,
        HoldHeavy,
        StalledDespatch,
        CategoryRegression,
        StoreStarvation,
    )
}


def build_detectors(
    rules: Iterable[str] | None = None,
    settings: Mapping[str, Mapping[str, Any]] | None = None,
) -> list[Detector]:
    """Instantiate the detectors for `rules` (default: all) with `settings` such as `{"R7": {"threshold": 0.4}}`."""
    rules = list(dict.fromkeys(DETECTORS if rules is None else rules))
    settings = settings or {}
    unknown_rules = sorted({*rules, *settings} - set(DETECTORS))
    if unknown_rules:
        raise ValueError(
            f"unknown rules {unknown_rules}; choose from {list(DETECTORS)}"
        )
    for rule_id, overrides in settings.items():
        allowed = [setting.name for setting in fields(DETECTORS[rule_id])]
        if not set(overrides) <= set(allowed):
            raise ValueError(
                f"{rule_id} has no settings {sorted(set(overrides) - set(allowed))}; choose from {allowed}"
            )
    return [DETECTORS[rule_id](**settings.get(rule_id, {})) for rule_id in rules]
