"""Record envelope and the payload models carried by the topics."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a landed message-log record, in landing order.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# A payload model is an ordered mapping of field name -> field kind.  Kinds:
#   "string"  a JSON string, or a JSON number taken as its text
#   "long"    an integer, a string holding an integer, or a number truncated toward zero
#   "integer" a JSON integer only (used by the published counts)
LOGIN_MODEL = {
    "userName": "string",
    "userPassword": "string",
    "ip": "string",
    "date": "long",
    "dateAsString": "string",
}

LOGOUT_MODEL = {
    "userName": "string",
    "ip": "string",
    "date": "long",
    "reason": "string",
}

COUNT_MODEL = {
    "userName": "string",
    "count": "integer",
    "windowStart": "integer",
    "windowEnd": "integer",
}

ACCOUNT_MODEL = {
    "userName": "string",
    "displayName": "string",
    "email": "string",
    "plan": "string",
    "status": "string",
    "country": "string",
    "updatedAt": "long",
}

# Default topic names of the deployed services.
LOGIN_TOPIC = "users-login"
COUNT_TOPIC = "users-counts"
LOGOUT_TOPIC = "users-logout"
ACCOUNT_TOPIC = "users-accounts"
LOGIN_CSV_TOPIC = "users-login-csv"

# Table (file) names of the landed topics inside a data folder.
LOGIN_TABLE = "login_topic"
LOGOUT_TABLE = "logout_topic"
ACCOUNT_TABLE = "account_topic"
COUNT_TABLE = "count_topic"
LOGIN_CSV_TABLE = "login_csv_topic"
TOPIC_TABLES = [LOGIN_TABLE, LOGOUT_TABLE, ACCOUNT_TABLE, COUNT_TABLE, LOGIN_CSV_TABLE]


def model_struct(model: dict[str, str]) -> T.StructType:
    """Typed Spark struct of a payload model (all fields nullable)."""
    kinds = {"string": T.StringType(), "long": T.LongType(), "integer": T.LongType()}
    return T.StructType([T.StructField(n, kinds[k], True) for n, k in model.items()])
