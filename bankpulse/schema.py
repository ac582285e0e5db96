"""Column names and declared schemas of the inputs and layers.

Declaring schemas avoids an inference pass over the input and pins the types
every KPI relies on. Extra columns in a delivery pass through untouched.
"""

from pyspark.sql import types as T

# The 14 columns of a customer extract, in delivery order.
EXTRACT_COLUMNS = [
    "RowNumber", "CustomerId", "Surname", "CreditScore", "Geography", "Gender", "Age",
    "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember",
    "EstimatedSalary", "Exited",
]

# The 12 customer attributes carried by both the extract and the change feed.
ATTRIBUTE_COLUMNS = EXTRACT_COLUMNS[2:]

EXTRACT_TYPES = {
    "RowNumber": T.LongType(),
    "CustomerId": T.LongType(),
    "Surname": T.StringType(),
    "CreditScore": T.IntegerType(),
    "Geography": T.StringType(),
    "Gender": T.StringType(),
    "Age": T.IntegerType(),
    "Tenure": T.IntegerType(),
    "Balance": T.DoubleType(),
    "NumOfProducts": T.IntegerType(),
    "HasCrCard": T.IntegerType(),
    "IsActiveMember": T.IntegerType(),
    "EstimatedSalary": T.DoubleType(),
    "Exited": T.IntegerType(),
}

EXTRACT_SCHEMA = T.StructType([T.StructField(c, EXTRACT_TYPES[c], True) for c in EXTRACT_COLUMNS])

# The header line of a landed CSV extract file.
CSV_HEADER = ",".join(EXTRACT_COLUMNS)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("CustomerId", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
    + [T.StructField(c, EXTRACT_TYPES[c], True) for c in ATTRIBUTE_COLUMNS]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("declared_rows", T.LongType(), True),
        T.StructField("sender", T.StringType(), True),
    ]
)

# Columns a customer table must carry for the KPIs; anything else passes through.
REQUIRED_COLUMNS = EXTRACT_COLUMNS


def missing_columns(df, required=REQUIRED_COLUMNS):
    """Required columns absent from ``df`` (names compare case-insensitively)."""
    present = {c.lower() for c in df.columns}
    return [c for c in required if c.lower() not in present]


def check_columns(df, required=REQUIRED_COLUMNS):
    """Raise if ``df`` lacks a required column; extra columns are allowed."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"customer table lacks columns: {', '.join(missing)}")
    return df
