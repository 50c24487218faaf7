"""Input table schemas, shared column names and validation helpers.

A customer has 19 *attributes*: five string columns (the *categories*) and 14 numeric columns (the *measures*).
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

CUSTOMER_ID = "clientnum"
ATTRITION_FLAG = "attrition_flag"
LABEL = "attrition_binary"

# The two valid values of the attrition flag.
CHURNED = "Attrited Customer"
RETAINED = "Existing Customer"

ATTRIBUTE_TYPES = {
    "customer_age": "int",
    "gender": "string",
    "dependent_count": "int",
    "education_level": "string",
    "marital_status": "string",
    "income_category": "string",
    "card_category": "string",
    "months_on_book": "int",
    "total_relationship_count": "int",
    "months_inactive_12_mon": "int",
    "contacts_count_12_mon": "int",
    "credit_limit": "double",
    "total_revolving_bal": "int",
    "avg_open_to_buy": "double",
    "total_amt_chng_q4_q1": "double",
    "total_trans_amt": "int",
    "total_trans_ct": "int",
    "total_ct_chng_q4_q1": "double",
    "avg_utilization_ratio": "double",
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
CATEGORIES = tuple(name for name, dtype in ATTRIBUTE_TYPES.items() if dtype == "string")
MEASURES = tuple(name for name, dtype in ATTRIBUTE_TYPES.items() if dtype != "string")

# Precomputed scores in the source data that leak the label. They are never used as features.
LEAKAGE_COLUMNS = ("naive_bayes_1", "naive_bayes_2")

# The base models of every ensemble, and the columns that hold their churn probabilities.
BASE_MODELS = ("forest", "depthwise", "leafwise")
BASE_PROBABILITIES = tuple(f"p_{name}" for name in BASE_MODELS)

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "card_customers": {
        CUSTOMER_ID: "bigint",
        ATTRITION_FLAG: "string",
        **ATTRIBUTE_TYPES,
        **dict.fromkeys(LEAKAGE_COLUMNS, "double"),
    },
    "customer_export_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "raw_line": "string",
    },
    "scoring_feed": {
        "feed_id": "bigint",
        CUSTOMER_ID: "bigint",
        "as_of": "timestamp",
        "received_at": "timestamp",
        **ATTRIBUTE_TYPES,
    },
    "whatif_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "customer_age": "int",
        "total_trans_amt": "int",
        "total_trans_ct": "int",
        "avg_utilization_ratio": "double",
        "total_revolving_bal": "int",
        "months_inactive_12_mon": "int",
        "contacts_count_12_mon": "int",
        "total_ct_chng_q4_q1": "double",
    },
    "validation_predictions": {
        "model_id": "bigint",
        "fold": "int",
        CUSTOMER_ID: "bigint",
        "held_out": "boolean",
        "attrited": "boolean",
        "predicted": "boolean",
        "probability": "double",
        **dict.fromkeys(BASE_PROBABILITIES, "double"),
    },
    "experiment_runs": {
        "run_id": "bigint",
        "ensemble_strategy": "string",
        "n_trials": "int",
        "feature_selection": "int",
        "feature_engineering": "int",
        "accuracy": "double",
        "roc_auc": "double",
        "pr_auc": "double",
        "f1": "double",
        "recall_score": "double",
        "precision_score": "double",
        "device": "string",
    },
    "churn_scores": {
        CUSTOMER_ID: "bigint",
        "customer_name": "string",
        "churn_probability": "double",
    },
    "message_templates": {
        "template_id": "bigint",
        "title": "string",
        "category": "string",
        "body": "string",
        "expected_response": "string",
    },
    "campaign_requests": {
        "campaign_id": "bigint",
        "requested_at": "timestamp",
        "tier": "string",
        "customer_count": "int",
        "template_id": "bigint",
        "custom_text": "string",
        "send_now": "boolean",
        "scheduled_minute": "int",
    },
    "message_log": {
        "message_id": "bigint",
        "campaign_id": "bigint",
        "customer_id": "bigint",
        "risk_level": "double",
        "message": "string",
        "sent_time": "timestamp",
        "status": "string",
    },
    "account_events": {
        "event_id": "bigint",
        CUSTOMER_ID: "bigint",
        "event_type": "string",
        "event_time": "timestamp",
        "received_at": "timestamp",
        "amount_cents": "bigint",
        "note": "string",
    },
    "past_campaigns": {"campaign_id": "bigint", "template_id": "bigint"},
    "message_responses": {
        "response_id": "bigint",
        "message_id": "bigint",
        "response_type": "string",
        "responded_at": "timestamp",
        "received_at": "timestamp",
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, input_name: str, missing: list[str]):
        super().__init__(f"{input_name} lacks required columns: {', '.join(missing)}")
        self.missing = missing


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Raise :class:`MissingColumnsError` listing any ``required`` columns missing from ``df`` (case-insensitive)."""
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in actual_columns]
    if missing:
        raise MissingColumnsError(input_name, missing)


def require_choice(option: str, value: object, choices: Iterable[object]) -> None:
    """Raise ``ValueError`` listing the valid values if ``value`` is not one of ``choices``."""
    choices = list(choices)
    if value not in choices:
        raise ValueError(
            f"unknown {option} {value!r}; choose from {', '.join(map(repr, choices))}"
        )
