"""Column names and types of the transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

LABEL = "isFraud"
LEGACY_FLAG = "isFlaggedFraud"
ID = "txn_id"
SENDER = "nameOrig"
DEST = "nameDest"
STEP = "step"
AMOUNT = "amount"

# The five money columns, in the order the profiling views use them.
MONEY_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
BALANCE_COLUMNS = MONEY_COLUMNS[1:]

# Declared type of every known transaction column, in table order.
TRANSACTION_TYPES: dict[str, T.DataType] = {
    "txn_id": T.LongType(),
    "step": T.LongType(),
    "type": T.StringType(),
    "amount": T.DoubleType(),
    "nameOrig": T.StringType(),
    "oldbalanceOrg": T.DoubleType(),
    "newbalanceOrig": T.DoubleType(),
    "nameDest": T.StringType(),
    "oldbalanceDest": T.DoubleType(),
    "newbalanceDest": T.DoubleType(),
    "isFraud": T.IntegerType(),
    "isFlaggedFraud": T.IntegerType(),
}

TRANSACTION_COLUMNS = [c for c in TRANSACTION_TYPES if c != LEGACY_FLAG]

# Columns every feature run needs.
FEATURE_REQUIRED = ["step", "amount", "nameOrig"]

# Columns added by engineer_features, in output order.
FEATURE_COLUMNS = [
    "hour", "tx_type", "log_amount", "tx_count_6hr", "cum_amount_sent",
    "sender_mean", "sender_std", "zscore_amount", "time_since_last_tx", "is_first_tx",
]

# Model inputs: seven numeric columns, then two categorical ones.
NUMERIC_INPUTS = [
    "hour", "log_amount", "tx_count_6hr", "cum_amount_sent",
    "oldbalanceOrg", "zscore_amount", "time_since_last_tx",
]
CATEGORICAL_INPUTS = ["type", "tx_type"]

# Transaction types that carry fraud in this data.
FRAUD_TYPES = ["CASH_OUT", "TRANSFER"]

# The per-transaction limit of the payment system.
MAX_TRANSACTION_AMOUNT = 10_000_000.0


def struct_for(columns: list[str]) -> T.StructType:
    """A schema of known transaction columns, in the given order."""
    return T.StructType([T.StructField(c, TRANSACTION_TYPES[c], True) for c in columns])
