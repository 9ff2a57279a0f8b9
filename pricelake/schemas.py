"""Fixed schemas of the tracker's tables. Nothing here is ever inferred."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The five text fields of one observation, in the lake's positional order.
OBSERVATION_FIELDS = ["site", "link", "data", "hora", "valor"]
KEY = ["link", "data", "hora"]

OBSERVATION = StructType([StructField(c, StringType()) for c in OBSERVATION_FIELDS])

STORE = StructType([StructField("id", LongType())] + OBSERVATION.fields)

LAKE_ROW = StructType(
    [StructField("object", StringType()), StructField("line_no", IntegerType())]
    + OBSERVATION.fields
    + [StructField("malformed", BooleanType())]
)

_STATS = [
    StructField("min_valor", DoubleType()),
    StructField("avg_valor", DoubleType()),
    StructField("max_valor", DoubleType()),
]

SNAPSHOT = StructType(
    [
        StructField("id", LongType()),
        StructField("produto", StringType()),
        StructField("ultimo_valor", DoubleType()),
        StructField("data_hora", StringType()),
    ]
    + _STATS
)

HISTORY = StructType(
    [
        StructField("id", LongType()),
        StructField("produto", StringType()),
        StructField("valor_atual", DoubleType()),
        StructField("data_hora", StringType()),
    ]
    + _STATS
)

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# Per-link running state carried between incremental history runs.
LINK_STATE = StructType(
    [
        StructField("link", StringType()),
        StructField("n", LongType()),
        StructField("sum_cents", DecimalType(38, 0)),
        StructField("min_cents", DecimalType(38, 0)),
        StructField("max_cents", DecimalType(38, 0)),
        StructField("upto_id", LongType()),
    ]
)

# Lake objects whose lines have been loaded.
LEDGER = StructType([StructField("object", StringType())])
