"""Clinical definitions used to build the derived tables: item IDs, diagnosis prefixes, time windows and thresholds."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import timedelta

CodePrefixes = Mapping[str, tuple[str, ...]]

# Item ID of each vital sign. If a cell matches several IDs, the first one listed here takes precedence.
VITAL_ITEMS = {"heart_rate": "220045", "map": "220052", "bun": "51006"}

# ICD code prefixes for each comorbidity flag, keyed by coding system suffix.
COMORBIDITIES: Mapping[str, CodePrefixes] = {
    "history_ckd": {"icd9": ("585",), "icd10": ("N18",)},
    "history_diabetes": {
        "icd9": ("250",),
        "icd10": ("E08", "E09", "E10", "E11", "E13"),
    },
    "history_chf": {"icd9": ("428",), "icd10": ("I50",)},
    "history_hypertension": {
        "icd9": ("401", "402", "403", "404", "405"),
        "icd10": ("I10", "I11", "I12", "I13", "I14", "I15"),
    },
    "history_sepsis": {
        "icd9": ("038", "99591", "99592"),
        "icd10": ("A40", "A41", "R652"),
    },
    "history_liver_disease": {
        "icd9": ("571",),
        "icd10": ("K70", "K71", "K72", "K73", "K74", "K75", "K76"),
    },
}

# The same flags with only single-prefix entries, for comparison with results computed without prefix lists or ranges.
NARROW_COMORBIDITIES: Mapping[str, CodePrefixes] = {
    flag: {
        system: prefixes for system, prefixes in systems.items() if len(prefixes) == 1
    }
    for flag, systems in COMORBIDITIES.items()
}

# Out-of-range values are data entry errors or use other units. Models exclude them; the derived tables keep them.
PLAUSIBLE_RANGES = {
    "heart_rate": (20, 250),
    "map": (20, 200),
    "bun": (1, 250),
    "creatinine": (0.1, 25),
    "urine": (0, 2500),
    "weight": (20, 350),
}


@dataclass(frozen=True)
class Definitions:
    """Configuration for identifying measurements and evaluating the KDIGO criteria.

    Values are assumed to be in kg, mg/dL and mL; units are never converted.

    Attributes:
        whole_codes: Match item IDs exactly against a cell's codes. Defaults to a substring match on the cell.
        lookback: How long before admission a reading can still be assigned to a stay.
        baseline_grace: How long after admission a result can still be used as the baseline.
        decimals: Decimal places to round an increase, ratio or rate to before comparison. Defaults to no
            rounding, so an increase from 0.9 to 1.2 falls just short of 0.3 in floating point.
    """

    weight_items: tuple[str, ...] = ("226512",)
    creatinine_items: tuple[str, ...] = ("50912",)
    urine_items: tuple[str, ...] = ("226559", "226560")
    vital_items: Mapping[str, str] = field(default_factory=lambda: VITAL_ITEMS)
    comorbidities: Mapping[str, CodePrefixes] = field(
        default_factory=lambda: COMORBIDITIES
    )
    whole_codes: bool = False

    lookback: timedelta = timedelta(days=7)
    baseline_grace: timedelta = timedelta(hours=24)

    spike_span: timedelta = timedelta(hours=48)
    spike_threshold: float = 0.3
    ratio_span: timedelta = timedelta(days=7)
    ratio_threshold: float = 1.5
    urine_span: timedelta = timedelta(hours=6)
    urine_threshold: float = 0.5
    decimals: int | None = None

    def to_json(self) -> str:
        """Serialize all attributes to a JSON object, with durations in hours."""
        return json.dumps(
            asdict(self), default=lambda duration: duration / timedelta(hours=1)
        )

    @classmethod
    def from_json(cls, text: str) -> Definitions:
        """Deserialize the output of `to_json`. Omitted attributes keep their default values."""

        def coerce_value(name: str, value: object) -> object:
            if isinstance(getattr(cls, name, None), timedelta):
                return timedelta(hours=value)
            return tuple(value) if isinstance(value, list) else value

        return cls(
            **json.loads(
                text,
                object_hook=lambda obj: {
                    name: coerce_value(name, obj[name]) for name in obj
                },
            )
        )


DEFAULT_DEFINITIONS = Definitions()
