"""Reading and validating gate policies written as JSON."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from backlog_gate.errors import PolicyError
from backlog_gate.functions.labels import first_matching_label
from backlog_gate.functions.values import to_number_lenient
from backlog_gate.operators.columns import with_columns_evaluated_once
from backlog_gate.policy import (
    FIXED_DEFAULTS,
    FIXED_RULE,
    QUANTILE_KEYS,
    QUANTILE_RULE,
    FixedPolicy,
    Policy,
    QuantilePolicy,
    policy_to_json,
)
from backlog_gate.storage import write_text

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OBJECT_SCHEMA = "map<string, string>"


def parse_policies(files_df: DataFrame) -> DataFrame:
    """Parse ``policy_name, config_json`` into a typed table with one ``status`` per policy.

    The status is ``ok``, ``bad_json``, ``unknown_rule`` or ``bad_threshold``. Only valid policies
    have a rule and thresholds, with defaults filled in. Keys that a rule doesn't use are ignored.
    """
    defaults = {**FIXED_DEFAULTS, **dict.fromkeys(QUANTILE_KEYS)}
    settings_df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            files_df, entries=_parse_json_object("config_json")
        ),
        rule=_get_setting("rule", FIXED_RULE),
        **{
            key.lower(): _get_setting(key, default) for key, default in defaults.items()
        },
    ).withColumns({key.lower(): to_number_lenient(key.lower()) for key in defaults})

    is_fixed = F.col("rule") == FIXED_RULE
    is_quantile = F.col("rule") == QUANTILE_RULE
    has_thresholds = F.expr(
        "c_min IS NOT NULL AND s_min IS NOT NULL AND v_max IS NOT NULL"
    )
    has_valid_quantiles = F.expr(
        "s_min_quantile BETWEEN 0 AND 1 AND v_max_quantile BETWEEN 0 AND 1"
    )
    status = first_matching_label(
        {
            "bad_json": F.isnull("entries"),
            "ok": (is_fixed & has_thresholds) | (is_quantile & has_valid_quantiles),
            "bad_threshold": is_fixed | is_quantile,
        },
        otherwise="unknown_rule",
    )

    def keep_if_valid(column: str, is_applicable: Column) -> Column:
        return F.when((F.col("status") == "ok") & is_applicable, F.col(column))

    return settings_df.withColumn("status", status).select(
        "policy_name",
        "status",
        keep_if_valid("rule", is_fixed | is_quantile).alias("gate_rule"),
        *(
            keep_if_valid(key.lower(), is_fixed).alias(key.lower())
            for key in FIXED_DEFAULTS
        ),
        *(
            keep_if_valid(key.lower(), is_quantile).alias(key.lower())
            for key in QUANTILE_KEYS
        ),
    )


def _parse_json_object(json_col: str) -> Column:
    """Return the top-level entries of a string that is exactly one JSON object, otherwise null.

    ``from_json`` ignores trailing content after the first value. Only a single value is valid both
    as the contents of an array and as the value of a key, so the string is parsed both ways.
    """
    parsed_array = F.from_json(
        F.concat(F.lit("["), json_col, F.lit("]")),
        f"array<{_JSON_OBJECT_SCHEMA}>",
        _STRICT_JSON_OPTIONS,
    )
    parsed_map = F.from_json(
        F.concat(F.lit('{"":'), json_col, F.lit("}")),
        f"map<string, {_JSON_OBJECT_SCHEMA}>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(F.isnotnull(parsed_map), F.map_entries(F.get(parsed_array, 0)))


def _get_setting(key: str, default: str | float | None) -> Column:
    """Return the last value for ``key`` as a string, or ``default`` only if the key is absent."""
    matches = F.filter("entries", lambda entry: entry["key"] == key)
    last_match = F.try_element_at(matches, F.lit(-1))
    return F.when(last_match.isNull(), F.lit(default).cast("string")).otherwise(
        last_match["value"]
    )


def to_policy(row: Row) -> Policy:
    """Convert a `parse_policies` row to a policy. Raises `PolicyError` if it is invalid."""
    if row.status != "ok":
        raise PolicyError(
            f"The gate policy {row.policy_name} can't be applied: {row.status}"
        )
    if row.gate_rule == FIXED_RULE:
        return FixedPolicy(row.c_min, row.s_min, row.v_max)
    return QuantilePolicy(row.s_min_quantile, row.v_max_quantile)


def read_policy_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a policy file, or a directory of them, as ``policy_name, config_json``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("policy_name"),
        F.col("value").alias("config_json"),
    )


def load_gate_policy(spark: SparkSession, path: str) -> Policy:
    """Load a single policy file. Raises `PolicyError` if it is invalid."""
    rows = parse_policies(read_policy_files(spark, path)).take(2)
    if len(rows) != 1:
        raise PolicyError(f"{path} must be a single policy file that is not empty.")
    return to_policy(rows[0])


def save_gate_policy(spark: SparkSession, policy: Policy, path: str) -> None:
    """Write a policy as a JSON file that `load_gate_policy` can read."""
    write_text(spark, path, policy_to_json(policy))
