"""Declared schemas of the accident tables, the event topic and the CSV export.

Every reader in this package passes one of these schemas instead of inferring
types, so a scan never needs an extra pass over the data and a malformed file
cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The accident table: one row per reported accident, 35 columns.
ACCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("Source", T.StringType()),
        T.StructField("Severity", T.IntegerType()),
        T.StructField("Start_Time", T.StringType()),
        T.StructField("End_Time", T.StringType()),
        T.StructField("Start_Lat", T.DoubleType()),
        T.StructField("Start_Lng", T.DoubleType()),
        T.StructField("End_Lat", T.DoubleType()),
        T.StructField("End_Lng", T.DoubleType()),
        T.StructField("Distance_mi", T.DoubleType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Street", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("County", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("Zipcode", T.StringType()),
        T.StructField("Timezone", T.StringType()),
        T.StructField("Airport_Code", T.StringType()),
        T.StructField("Weather_Timestamp", T.StringType()),
        T.StructField("Temperature_F", T.DoubleType()),
        T.StructField("Humidity_pct", T.DoubleType()),
        T.StructField("Pressure_in", T.DoubleType()),
        T.StructField("Visibility_mi", T.DoubleType()),
        T.StructField("Wind_Direction", T.StringType()),
        T.StructField("Wind_Speed_mph", T.DoubleType()),
        T.StructField("Precipitation_in", T.DoubleType()),
        T.StructField("Weather_Condition", T.StringType()),
        T.StructField("Crossing", T.BooleanType()),
        T.StructField("Junction", T.BooleanType()),
        T.StructField("Traffic_Signal", T.BooleanType()),
        T.StructField("Stop", T.BooleanType()),
        T.StructField("Railway", T.BooleanType()),
        T.StructField("Bump", T.BooleanType()),
        T.StructField("Sunrise_Sunset", T.StringType()),
        T.StructField("Civil_Twilight", T.StringType()),
    ]
)

ACCIDENT_COLUMNS = [f.name for f in ACCIDENT_SCHEMA.fields]

# Road features recorded as booleans near each accident.
ROAD_FEATURES = ["Crossing", "Junction", "Traffic_Signal", "Stop", "Railway", "Bump"]

# The event topic as a stream or table: one row per message.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_time", T.TimestampNTZType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Archived event messages: one row per accepted message, partitioned by event_date.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("City", T.StringType()),
        T.StructField("Severity", T.IntegerType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# Log of reported and revised accidents.
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("ID", T.StringType()),
        T.StructField("revised_at", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        T.StructField("Severity", T.IntegerType()),
        T.StructField("Lanes_Blocked", T.IntegerType()),
        T.StructField("Status", T.StringType()),
    ]
)

# Physical lines of exported CSV files.
CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The twelve fields of an export line, in file order.
EXPORT_COLUMNS = [
    "ID",
    "Source",
    "Severity",
    "Start_Time",
    "End_Time",
    "Street",
    "City",
    "State",
    "Zipcode",
    "Weather_Condition",
    "Civil_Twilight",
    "Description",
]

EXPORT_HEADER = ",".join(EXPORT_COLUMNS)

# Typed rows parsed from export lines.
EXPORT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ID", T.StringType()),
        T.StructField("Source", T.StringType()),
        T.StructField("Severity", T.IntegerType()),
        T.StructField("Start_Time", T.TimestampNTZType()),
        T.StructField("End_Time", T.TimestampNTZType()),
        T.StructField("Street", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("Zipcode", T.StringType()),
        T.StructField("Weather_Condition", T.StringType()),
        T.StructField("Civil_Twilight", T.StringType()),
        T.StructField("Description", T.StringType()),
    ]
)

# All reports on exported files in one table, partitioned by report.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("Severity", T.IntegerType()),
        T.StructField("count", T.LongType()),
    ]
)

# JSON payload of one event message. Every field is read as text so that a
# bare NaN, a float severity or a missing key never rejects the whole message;
# the decoder converts each field itself.
EVENT_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("City", T.StringType()),
        T.StructField("Severity", T.StringType()),
        T.StructField("Timestamp", T.StringType()),
    ]
)
