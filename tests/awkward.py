"""Small edge-case input tables sampled from boundary, extreme and invalid values.

All data, including the deliberately corrupted text, is synthetic. Non-null and uniqueness
constraints hold only for the keys that the tables guarantee.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from holdfast.columns import NUMERIC_FEATURES
from holdfast.sources.schemas import DOUBLE, INT, SCHEMAS

USER_IDS = [*range(-3, 117), 2**63 - 1, -(2**63)]
SKEWED_USER_ID = 7

TEXTS = [
    None,
    "",
    " ",
    "None",
    "null",
    "\\N",
    " padded ",
    'a "quoted", text',
    '"',
    '""',
    "two\nlines",
    "return\rand\r\nfeed",
    "back\\slash\\",
    "#hash",
    "é",
    "é",
    "Ａ",
    "\U0001f600",
    "x" * 5000,
]
CHANNELS = [
    "organic",
    "bank",
    "affiliate_1",
    "affiliate_9",
    "affiliate_10",
    "Affiliate_1",
]
AGES = [None, -1, 0, 13, 14, 15, 29, 30, 44, 74, 75, 76, 999]
AMOUNTS = [
    "0",
    "-0.01",
    "12.34",
    "-249999.99",
    "-250000",
    "450000",
    "9999999999999999.99",
]
CUTOFF = datetime(2026, 4, 12)


def tables(seed=0):
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)

    def random_text(*common_values):
        return rng.choice(common_values if rng.random() < 0.75 else TEXTS)

    def random_user_id():
        return rng.choice(
            [
                None,
                SKEWED_USER_ID,
                SKEWED_USER_ID,
                SKEWED_USER_ID,
                *rng.choices(USER_IDS, k=6),
            ]
        )

    def random_timestamp(user_id):
        if rng.random() < 0.04 or (user_id or 1) % 19 == 0:
            return None
        last_day_offset = [-45, -8, -1, 0, 16, 32][(user_id or 0) % 6]
        days_back = rng.choice(
            [0, 0, 1, 2, 3, 6, 7, 13, 14, 15, 30, 31, 45, 89, 90, 20_000]
        )
        offset_micros = rng.choice([0, 0, 1, 43_200_000_000, 86_399_999_999])
        return CUTOFF + timedelta(
            days=last_day_offset - days_back, microseconds=offset_micros
        )

    def make_log_rows(key, time_column, size, **generators):
        rows = []
        for record_id in range(size):
            user_id = random_user_id()
            load_date = date(2026, 5, 13) - timedelta(
                days=rng.choice([0, 1, 2, 3, 4, 13, 31, 90])
            )
            row = {
                key: record_id,
                "user_id": user_id,
                time_column: random_timestamp(user_id),
                "load_date": load_date,
            }
            rows += [
                row | {name: generate() for name, generate in generators.items()}
            ] * rng.choice([1] * 8 + [2, 3])
        return rng.sample(rows, len(rows))

    def make_lookup_rows(size, **generators):
        return [
            {
                "user_id": random_user_id(),
                **{name: generate() for name, generate in generators.items()},
            }
            for _ in range(size)
        ]

    def random_feature(field):
        if field.name == "age":
            return rng.choice(AGES)
        if field.dataType == DOUBLE:
            return rng.choice(
                [None, math.nan, 0.0, 0.0, 0.5, 1.0, 20.0, 20.5, -40.0, 1e15]
            )
        if field.dataType == INT:
            return rng.choice([None, 2**31 - 1] + [0, 1] * 8)
        return rng.choice([None, -1, 2**63 - 1] + [0, 0, 1, 3, 3, 9] * 3)

    def make_tree(tree_id):
        splits = [
            rng.choice(
                [
                    {"feature": "gender", "category": rng.choice(["F", "Unknown", ""])},
                    {"feature": "tx_trend", "border": rng.choice([0.0, 1.0])},
                    {"feature": rng.choice(NUMERIC_FEATURES[4:]), "border": 0.0},
                    {"feature": rng.choice(NUMERIC_FEATURES[4:]), "border": 0.5},
                ]
            )
            for _ in range(tree_id % 6 + 1)
        ]
        leaves = range(2 ** len(splits))
        return {
            "tree_id": tree_id * 10,
            "splits": splits,
            "leaf_values": [rng.randint(-(2**23), 2**23) / 2**24 for _ in leaves],
            "leaf_weights": [float(rng.randint(1, 500)) for _ in leaves],
        }

    def sample_user_ids():
        return rng.sample(USER_IDS, 105)

    def random_metric():
        return rng.choice([None, math.nan, 0.0, -5.0, 100.0, 100.0, 150.0])

    registration_dates = [
        None,
        *(
            CUTOFF.date() - timedelta(days=days_back)
            for days_back in range(-20, 140, 7)
        ),
    ]
    return {
        "app_users": [
            {
                "user_id": user_id,
                "age": rng.choice(AGES),
                "gender": random_text("F", "M", "Unknown"),
                "city": random_text("Northport", "northport"),
                "registration_date": rng.choice(
                    registration_dates + [date(2026, 4, 6)]
                ),
            }
            for user_id in sample_user_ids()
        ],
        "app_events": make_log_rows(
            "event_id",
            "event_timestamp",
            900,
            event_type=lambda: random_text(
                "login", "transfer", "open_card", "Transfer"
            ),
            status=lambda: random_text("completed", "error", "error", "error "),
        ),
        "card_transactions": make_log_rows(
            "tx_id",
            "tx_date",
            700,
            category=lambda: random_text(
                "purchase", "p2p", "p2p", "atm", "cashin", "P2P"
            ),
            amount=lambda: rng.choice([None, *map(Decimal, AMOUNTS)]),
            status=lambda: random_text("success", "failed", "failed", "Failed"),
            terminal_type=lambda: random_text("pos", "app"),
        ),
        "user_products": make_lookup_rows(
            400,
            purchase_date=lambda: random_timestamp(rng.choice([2, 3])),
            product_type=lambda: random_text(
                "flights", "tickets", "groceries", "media", "Media"
            ),
        ),
        "acquisition": [
            row | {"id": record_id}
            for record_id, row in zip(
                rng.sample(range(-100, 200), 300),
                make_lookup_rows(300, channel=lambda: random_text(*CHANNELS)),
            )
        ],
        "pltv_predictions": make_lookup_rows(
            400,
            pltv_predicted=lambda: rng.choice(
                [random_metric(), rng.uniform(-50, 5000)]
            ),
        ),
        "user_segments": make_lookup_rows(
            250, segment=lambda: random_text("VIP", "Medium", "Loss-Making", "vip")
        ),
        "feature_store": [
            {
                field.name: random_feature(field)
                for field in SCHEMAS["feature_store"][1:-1]
            }
            | {"user_id": user_id, "gender": random_text("F", "M")}
            for user_id in sample_user_ids()
        ],
        "channel_romi": [
            {
                "channel": random_text(*CHANNELS),
                "users": 5,
                "avg_pltv": random_metric(),
                "cac_kzt": random_metric(),
            }
            for _ in range(30)
        ],
        "risk_scores": [
            {
                "user_id": user_id,
                "run_date": date(2026, 5, 12) - timedelta(weeks=weeks_back),
                "churn_prob": rng.choice(
                    [0.0, 0.4, 0.5, 0.55, 1.0, rng.random(), rng.random()]
                ),
            }
            for weeks_back in range(3)
            for user_id in sample_user_ids()
        ],
        "model_trees": [make_tree(tree_id) for tree_id in rng.sample(range(60), 60)],
    }
