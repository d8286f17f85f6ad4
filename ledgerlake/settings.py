"""Business constants of the lake.

Every operator takes these as parameters; the values here are the defaults.
"""

import datetime as _dt

# Hour 1 of the transaction export is this instant (UTC, no zone stored).
TIME_ANCHOR = "2025-01-01 00:00:00"

# Salt used when none is configured: for development and tests only.
DEV_SALT = "dev-only-salt"

# Spark setting that carries the masking salt for a deployment.
SALT_CONF = "spark.ledgerlake.piiSalt"

# Spark setting that names the lake root folder (shared storage on a cluster).
LAKE_ROOT_CONF = "spark.ledgerlake.lakeRoot"

BASE_CURRENCY = "EUR"
QUOTE_CURRENCIES = ("USD", "GBP")
CONVERSION_CURRENCY = "USD"

# First day the FX loader asks for, so that 1 January has a rate to carry forward.
FX_FIRST_DATE = _dt.date(2024, 12, 23)

# The source system's known flag rule: a TRANSFER strictly above this amount.
FLAG_RULE_TYPE = "TRANSFER"
FLAG_RULE_MIN_AMOUNT = "200000"

# Valid amount range; TRANSFER has no upper limit.
AMOUNT_MIN = "0"
AMOUNT_MAX = "10000000.00"
AMOUNT_MAX_EXEMPT_TYPE = "TRANSFER"

# Transaction types of the export, in the order of the dashboard columns.
TXN_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT")

# Rule outcomes of the fact table.
RULE_OUTCOMES = ("caught", "missed", "false_alarm", "clean")

# Types whose sender balance goes up by the amount; all others go down.
CREDIT_TYPE = "CASH_IN"
DEBIT_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT")

# The eleven columns of the transaction export, in file order.
SOURCE_COLUMNS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
)
MONEY_SOURCE_COLUMNS = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)
LINEAGE_COLUMNS = ("_source_row", "_source_file", "_source_sha256", "_ingested_at")

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
RATE = "decimal(18,8)"
