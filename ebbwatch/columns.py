"""Column names shared by the feature tables and the model."""

KEY_COLUMNS = ("client_id", "date")

MEASURES = (
    "sales_net",
    "order_time",
    "n_channels",
    "n_branches",
    "n_products",
    "n_order",
    "payment_time",
)

# Maps each relative-change column to its source measure. The branch count has no change column.
CHANGE_TO_MEASURE = {
    "sales_change": "sales_net",
    "order_time_change": "order_time",
    "channel_change": "n_channels",
    "product_change": "n_products",
    "order_n_change": "n_order",
    "payment_time_change": "payment_time",
}

# Classifier input columns, in feature vector order.
FEATURES = (*MEASURES, *CHANGE_TO_MEASURE, "quali_relation", "client_age")

PERIOD_COLUMNS = (*KEY_COLUMNS, *MEASURES)
CHANGE_COLUMNS = (*PERIOD_COLUMNS, *CHANGE_TO_MEASURE)
LABEL_COLUMNS = (*CHANGE_COLUMNS, "churn")
DATASET_COLUMNS = (*LABEL_COLUMNS, "quali_relation", "client_age")
