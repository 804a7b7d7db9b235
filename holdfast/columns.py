"""Column lists shared across jobs."""

# Numeric columns of the feature table, in schema order.
STORED_FEATURES = (
    "tx_cnt_1d",
    "tx_vol_1d",
    "tx_cnt_3d",
    "tx_vol_3d",
    "tx_cnt_7d",
    "tx_vol_7d",
    "tx_cnt_14d",
    "tx_vol_14d",
    "purchase_7d",
    "p2p_7d",
    "atm_7d",
    "cashin_7d",
    "max_tx_7d",
    "active_days_7d",
    "failed_tx_7d",
    "evt_cnt_1d",
    "evt_cnt_7d",
    "uniq_evt_7d",
    "evt_cnt_14d",
    "open_card_7d",
    "transfer_evt_7d",
    "completed_evt_7d",
    "error_evt_7d",
    "products_7d",
    "has_flights_7d",
    "has_tickets_7d",
    "has_groceries_7d",
    "has_media_7d",
    "large_p2p_7d",
    "elite_p2p_7d",
    "proxy_ltv_90d",
    "age",
)

# Features derived from the stored features and the acquisition channel.
DERIVED_FEATURES = (
    "tx_trend",
    "evt_trend",
    "vol_trend",
    "error_evt_rate",
    "failed_tx_rate",
    "completed_evt_rate",
    "digital_ratio",
    "product_depth",
    "is_paid_channel",
)

NUMERIC_FEATURES = STORED_FEATURES + DERIVED_FEATURES
CATEGORICAL_FEATURES = ("gender",)
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Product types that have a flag in the feature table and are offered as upsells.
CROSS_SELL_PRODUCTS = ("flights", "tickets", "groceries", "media")
PRODUCT_FLAGS = tuple(f"has_{product}_7d" for product in CROSS_SELL_PRODUCTS)

# Schema of the scored-user file consumed by reports and campaign tools.
SCORED_USER_TYPES = {
    "user_id": "bigint",
    "age": "int",
    "gender": "string",
    "acq_channel": "string",
    "churn_prob": "double",
    "pltv_predicted": "double",
    "uplift_segment": "string",
    "error_evt_rate": "double",
    "failed_tx_rate": "double",
    "tx_trend": "double",
    "product_depth": "int",
    "churn_label": "int",
    "proxy_ltv_90d": "double",
    "tx_cnt_7d": "bigint",
    "evt_cnt_7d": "bigint",
}
SCORED_USER_COLUMNS = tuple(SCORED_USER_TYPES)
