"""Column groups and descriptions for receipt lines."""

NAME_COLUMNS = ("store_name", "product_name", "aisle")
AMOUNT_COLUMNS = ("unit_price", "total_amount", "discount_amount", "final_amount")
MEASURE_COLUMNS = ("quantity", *AMOUNT_COLUMNS, "loyalty_points")

# The source has no primary key, so these five columns, in their raw spelling, form the natural key.
LINE_KEY = ("customer_id", "store_name", "transaction_date", "product_name", "aisle")

# The same key, ordered for fast sorting: timestamps are compact and rarely tie.
LINE_KEY_BY_TIME = (
    "transaction_date",
    "product_name",
    "customer_id",
    "store_name",
    "aisle",
)

# The descriptive (non-measure) columns of a line, in source table order.
DESCRIPTOR_COLUMNS = (
    "transaction_id",
    "customer_id",
    "store_name",
    "transaction_date",
    "aisle",
    "product_name",
)
SOURCE_COLUMNS = (*DESCRIPTOR_COLUMNS, *MEASURE_COLUMNS)

# When a line is ingested more than once, deduplication keeps the greatest row by these columns.
INGESTION_ORDER = ("_ingested_at", *MEASURE_COLUMNS)

# Catalog comments, applied to these columns in every table that contains them.
COLUMN_DESCRIPTIONS = {
    "transaction_id": "The receipt",
    "customer_id": "The loyalty card",
    "quantity": "Units sold; negative for a return",
    "unit_price": "The price of one unit",
    "total_amount": "Gross amount as the till gave it, normally price times quantity",
    "discount_amount": "The discount on the line",
    "final_amount": "Net amount as the till gave it, normally gross less discount",
    "_ingested_at": "The UTC time of the load that brought the row",
    "_source_file": "Where that load came from",
    "ingestion_date": "The UTC day of the load",
    "sale_day": "The UTC day of the sale; filter on it to skip other days",
    "transaction_key": "MD5 of customer, store, time, product and aisle, as spelled",
    "customer_key": "MD5 of the customer id",
    "store_key": "MD5 of the title-cased store name",
    "product_key": "MD5 of the title-cased product name and aisle",
    "avg_unit_price": "The plain mean of all prices loaded, not weighted by quantity",
    "valid_from": "The start of the version, inclusive",
    "valid_to": "The end of the version, exclusive; null while it is open",
    "total_transactions": "The number of lines, not of receipts",
    "total_revenue": "Revenue before discounts",
    "net_revenue": "Revenue after discounts",
    "avg_basket_value": "The mean net amount of a line, not of a receipt",
}
