"""Small test tables of edge cases: nulls, ties, boundary values and malformed strings.

All names, messages and corrupted lines are synthetic.
"""

import random
from math import nan

from holdfast.schema import CHURNED, RETAINED, TABLE_SCHEMAS
from tests.support import at

TIMESTAMPS = [
    None,
    *map(
        at,
        [
            "2024-12-31 23:59:59",
            "2025-01-01 00:00",
            "2025-03-09 02:30:59",
            "2025-03-31 23:59:59.999999",
        ],
    ),
    *map(
        at,
        [
            "2025-04-01 00:00",
            "2025-04-14 12:00",
            "2025-04-15 00:00",
            "2025-10-01 00:00",
        ],
    ),
    *map(at, ["2025-12-31 23:59:59", "2026-01-01 00:00"]),
]
PROBABILITIES = [
    None,
    nan,
    0.0,
    0.0005,
    0.3,
    0.4,
    0.5,
    0.5,
    0.6,
    0.65,
    0.7,
    0.8,
    0.8125,
    0.99996,
    1.0,
]
ATTRIBUTE_VALUES = {
    "customer_age": [None, 0, 18, 30, 31, 35, 40, 41, 44, 104],
    "gender": [None, "F", "M", "f", ""],
    "dependent_count": [None, 0, 1, 2, 10],
    "education_level": [
        None,
        "Unknown",
        "UNKNOWN",
        " Unknown",
        "대졸",
        "Ｚ",
        "😀",
        'a, "b"',
        "it's `x`.y\\",
    ],
    "marital_status": [None],
    "income_category": [None, "$1", "$2", "Unknown"],
    "card_category": ["Gold", "GOLD", "Gold "],
    "months_on_book": [36],
    "total_relationship_count": [None],
    "months_inactive_12_mon": [None, 0, 3, 4, 12, 13],
    "contacts_count_12_mon": [None, 0, 3, 4, 20],
    "credit_limit": [None, nan, 0.0, 1200.0, 1500.25, 2000.0, 2250.0, 2750.5, 42000.5],
    "total_revolving_bal": [None, -2, -1, 0, 500, 100_000],
    "avg_open_to_buy": [0.0, -0.0, nan],
    "total_amt_chng_q4_q1": [None, nan, 0.25, 0.5, 0.75],
    "total_trans_amt": [None, 0, 10, 100, 4000, 100_000, 2_147_483_647],
    "total_trans_ct": [None, -1, 0, 60, 61, 200],
    "total_ct_chng_q4_q1": [None, nan, -1.0, 0.0, 0.79, 0.8, 3.0],
    "avg_utilization_ratio": [None, nan, -0.004, 0.0, 0.3, 0.31, 0.6, 0.61, 1.0, 1.2],
}

EXPORT_HEADER = ",".join(TABLE_SCHEMAS["card_customers"])
EXPORT_FIELDS = "7,Existing Customer,45,F,2,Master,Single,$1,Gold,36,3,1,2,1200.5,0,1200,0.7,4000,60,0.8,0.3,1e-5,1"


def make_export_line(**overrides: str) -> str:
    """Build a CSV export line from valid defaults, overriding the given fields."""
    return ",".join(
        (
            dict(zip(TABLE_SCHEMAS["card_customers"], EXPORT_FIELDS.split(",")))
            | overrides
        ).values()
    )


BAD_INTEGERS = (" 45", "45.0", "4O", "2147483648", "４５", "-", "45\n")
BAD_DOUBLES = ("NaN", "Infinity", "1e999", "1.5d", '"3,120"', "0x10")

# Pairs of (raw line, expected rejection reason). The reason is None for valid lines.
EXPORT_LINES = [
    (make_export_line(), None),
    (make_export_line(), None),
    (
        make_export_line(
            education_level='"College, ""part time"""',
            gender='""',
            customer_age='"+045"',
        ),
        None,
    ),
    (
        make_export_line(
            gender=' F"',
            marital_status='""""',
            credit_limit="-1.5E+3",
            naive_bayes_2="",
        ),
        None,
    ),
    (
        make_export_line(
            education_level='"' + 'long, ""text"" ' * 5000 + '"',
            total_trans_amt="-2147483648",
        ),
        None,
    ),
    (make_export_line() + ",", "field_count"),
    (make_export_line()[:40], "field_count"),
    (make_export_line().replace(",", ";"), "field_count"),
    (make_export_line(gender='"F'), "field_count"),
    (make_export_line(gender='"F"x', customer_age="x"), "field_count"),
    (" ", "field_count"),
    (EXPORT_HEADER, "bad_number"),
    *((make_export_line(customer_age=text), "bad_number") for text in BAD_INTEGERS),
    *((make_export_line(credit_limit=text), "bad_number") for text in BAD_DOUBLES),
    (make_export_line(clientnum="9223372036854775808"), "bad_number"),
    (make_export_line(clientnum="", customer_age="?"), "bad_number"),
    (make_export_line(clientnum=""), "no_id"),
    ("," * 22, "no_id"),
]


def build() -> dict[str, list[dict]]:
    """Generate the rows of every table, skewed so that one key accounts for about a third of each."""
    rng = random.Random(7)

    def generate_rows(key: str, count: int, **column_values: list) -> list[dict]:
        return [
            {key: number}
            | {name: rng.choice(pool) for name, pool in column_values.items()}
            for number in range(count)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 4)

    accounts = [None, 3, 3, 3, 4, 5, 6, 7, 999]
    scores = [None, nan, 0.0, 0.5, 0.5, 0.75, 0.75, 1.0]
    flags = [
        CHURNED,
        CHURNED,
        RETAINED,
        RETAINED,
        RETAINED,
        None,
        "Unknown",
        f"{CHURNED} ",
    ]
    customers = generate_rows("clientnum", 61, attrition_flag=flags, **ATTRIBUTE_VALUES)
    duplicate_customers = [
        customers[0] | {"clientnum": -number, "credit_limit": (None, nan)[number % 2]}
        for number in range(1, 28)
    ]
    predictions = generate_rows(
        "clientnum",
        260,
        model_id=[1] * 8 + list(range(2, 18)),
        fold=[1, 1, 1, 2, 3],
        held_out=[True, True, True, False],
        attrited=[True, False, False],
        predicted=[True, False],
        **dict.fromkeys(
            ("probability", "p_forest", "p_depthwise", "p_leafwise"), PROBABILITIES
        ),
    )
    unscored = {"fold": 1, "clientnum": 1, "attrited": True, "predicted": False}
    predictions += [
        unscored | {"model_id": 98, "held_out": True},
        unscored | {"model_id": 99, "held_out": False},
    ]
    lines = [EXPORT_HEADER, None, "", *(line for line, _ in EXPORT_LINES)]
    bodies = [None, "", " ", "[고객명]님,\n[고객명]!", "no name", "[[고객명]고객명]"]
    responses = ["14%", "17.5%", None, "14%\n", ".5%", "１４%"]
    tables = {
        "card_customers": customers + duplicate_customers,
        "customer_export_lines": [
            {"file_id": 1, "line_no": line_no, "raw_line": line}
            for line_no, line in enumerate(lines, 1)
        ],
        "scoring_feed": add_duplicates(
            generate_rows(
                "feed_id",
                40,
                clientnum=accounts,
                as_of=TIMESTAMPS[1:4],
                received_at=TIMESTAMPS[1:],
                **ATTRIBUTE_VALUES
                | {
                    "card_category": [None, "Gold", "Black"],
                    "marital_status": [None, "Single"],
                },
            )
        ),
        "whatif_requests": add_duplicates(
            generate_rows(
                "request_id", 200, requested_at=TIMESTAMPS[1:], **ATTRIBUTE_VALUES
            )
        ),
        "validation_predictions": add_duplicates(predictions),
        "experiment_runs": generate_rows(
            "run_id",
            200,
            ensemble_strategy=["stacking"] * 3
            + [None, "", "Stacking", "soft VOTING", " voting", "éA"],
            n_trials=[None, 30, 30, 60],
            feature_selection=[None, 0, 1],
            feature_engineering=[None, 0, 1],
            device=[None, "cpu"],
            **dict.fromkeys(
                (
                    "accuracy",
                    "roc_auc",
                    "pr_auc",
                    "f1",
                    "recall_score",
                    "precision_score",
                ),
                scores,
            ),
        ),
        "churn_scores": generate_rows(
            "clientnum",
            80,
            customer_name=[None, "", " Kim ", "$1", "a\\b", "[고객명]"],
            churn_probability=PROBABILITIES,
        ),
        "message_templates": [
            {
                "template_id": number,
                "title": f"title {number}",
                "body": body,
                "expected_response": response,
            }
            for number, (body, response) in enumerate(zip(bodies, responses))
        ],
        "campaign_requests": generate_rows(
            "campaign_id",
            40,
            requested_at=TIMESTAMPS[1:],
            tier=[None, "all", "high", "mid", "low", "HIGH"],
            customer_count=[None, -1, 0, 1, 5, 2_147_483_647],
            template_id=[None, 0, 1, 2, 3, 4, 5, 77],
            custom_text=[None, None, None, "", "Dear [고객명]"],
            send_now=[None, True, False],
            scheduled_minute=[None, 0, 150, 1500, -5],
        ),
        "message_log": add_duplicates(
            generate_rows(
                "message_id",
                200,
                campaign_id=[1] * 6 + list(range(12)),
                customer_id=list(range(20)),
                risk_level=PROBABILITIES,
                message=[None, "", "[고객명]님"],
                sent_time=TIMESTAMPS,
                status=[None, "발송 완료", "발송 완료", "발송 완료 ", "예약됨"],
            )
        ),
        "account_events": add_duplicates(
            generate_rows(
                "event_id",
                150,
                clientnum=accounts,
                event_type=[
                    None,
                    "purchase",
                    "purchase",
                    "purchase",
                    "contact",
                    "refund",
                    "Purchase",
                ],
                event_time=TIMESTAMPS,
                received_at=TIMESTAMPS[1:],
                amount_cents=[None, 0, 500, -500, 10**15],
            )
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()} | {
        "past_campaigns": generate_rows("campaign_id", 6, template_id=[None, 0, 1, 77]),
        "message_responses": add_duplicates(
            generate_rows(
                "response_id",
                900,
                message_id=[None, 999, *[7] * 20, *range(200)],
                response_type=[None, "open", "click", "reply", "opt_out", "Click"],
                responded_at=TIMESTAMPS,
                received_at=TIMESTAMPS[1:],
            )
        ),
    }
