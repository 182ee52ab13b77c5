"""Column names and default settings shared by every stage."""

from dataclasses import dataclass

# The fields of an exported issue, in file order.
ISSUE_FIELDS = (
    "internal_id",
    "issue_key",
    "project",
    "created_ts",
    "updated_ts",
    "issue_type",
    "status",
    "priority",
    "summary",
    "description",
)
ISSUE_SCHEMA = ", ".join(f"{field} string" for field in ISSUE_FIELDS)

# The tracker's priorities, most urgent first.
PRIORITIES = ("Blocker", "Critical", "Major", "Minor", "Trivial")

# Minimum cleaned text length. Shorter texts carry too little information to score.
MIN_TEXT_LEN = 30

# Default sizes of the top-K selection sets.
DEFAULT_KS = (50, 100, 250, 500)
DEFAULT_DEPTH = max(DEFAULT_KS)

RANK = "rank_priority_only"

# The columns of the ranked baseline and of every top-K set derived from it.
BASELINE_COLUMNS = (
    RANK,
    "issue_key",
    "project",
    "created_ts",
    "updated_ts",
    "issue_type",
    "status",
    "priority",
    "priority_ordinal",
    "text_len",
    "text",
)


@dataclass(frozen=True)
class Signal:
    """A readiness signal, with its scorer's required inputs and accepted score column names."""

    name: str
    column: str
    required_inputs: tuple[str, ...]
    accepted_names: tuple[str, ...]


# Accepted names are listed in order of precedence.
CRITICALITY = Signal(
    name="criticality",
    column="c",
    required_inputs=("system", "class"),
    accepted_names=("Criticality", "criticality", "C", "criticality_score"),
)
SPECIFICITY = Signal(
    name="specificity",
    column="s",
    required_inputs=("req_id", "system", "class", "source"),
    accepted_names=("S_final_sys", "specificity", "S", "specificity_score"),
)
VOLATILITY = Signal(
    name="volatility",
    column="v",
    required_inputs=("req_id", "system", "class"),
    accepted_names=("V_final", "volatility", "V", "volatility_score"),
)
SIGNALS = (CRITICALITY, SPECIFICITY, VOLATILITY)
SCORE_COLUMNS = tuple(signal.column for signal in SIGNALS)

# Required columns of a scores file.
SCORE_FILE_COLUMNS = ("issue_key", "C", "S", "V")
