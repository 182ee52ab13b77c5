"""Gate policies, each defining a rule and its configured thresholds."""

import json
from dataclasses import dataclass

from backlog_gate.errors import PolicyError

# Rule names and threshold keys as they appear in policy files.
FIXED_RULE = "LOCKED_GATE_V1"
QUANTILE_RULE = "LOCKED_GATE_V2"
FIXED_DEFAULTS = {"C_min": 0.0, "S_min": 0.0, "V_max": 1.0}
QUANTILE_KEYS = ("S_min_quantile", "V_max_quantile")


@dataclass(frozen=True)
class FixedPolicy:
    """Defer issues whose scores fall outside fixed thresholds."""

    c_min: float = FIXED_DEFAULTS["C_min"]
    s_min: float = FIXED_DEFAULTS["S_min"]
    v_max: float = FIXED_DEFAULTS["V_max"]

    rule = FIXED_RULE
    keys = tuple(FIXED_DEFAULTS)


@dataclass(frozen=True)
class QuantilePolicy:
    """Defer the least specific and the most volatile issues, relative to all scored issues."""

    s_min_quantile: float
    v_max_quantile: float

    rule = QUANTILE_RULE
    keys = QUANTILE_KEYS

    def __post_init__(self) -> None:
        if not (0 <= self.s_min_quantile <= 1 and 0 <= self.v_max_quantile <= 1):
            raise PolicyError(f"Quantiles must lie between 0 and 1: {self}")


Policy = FixedPolicy | QuantilePolicy

DECILE_POLICY = QuantilePolicy(s_min_quantile=0.10, v_max_quantile=0.90)
QUARTER_POLICY = FixedPolicy(c_min=0.25, s_min=0.25, v_max=0.75)


def policy_to_json(policy: Policy) -> str:
    """Serialize a policy to the JSON format used in policy files."""
    thresholds = {key: getattr(policy, key.lower()) for key in policy.keys}
    return json.dumps({"rule": policy.rule, **thresholds}, indent=2)
