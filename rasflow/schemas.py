"""Table schemas, feature layouts and fixed vocabularies."""

from __future__ import annotations

from pyspark.sql import types as T

# Vocabularies of the one-hot inputs, as the model was built with them
# (case-sensitive; anything else encodes as all zeros).
CHANNELS = ["C", "E", "S", "D", "A"]
COMPONENTS = ["KERNEL", "LINKCARD", "APP", "MMCS", "HARDWARE", "DISCOVERY",
              "CMCS", "BGLMASTER", "MONITOR", "SERV_NET"]
LEVELS = ["INFO", "FATAL", "WARNING", "SEVERE", "ERROR", "FAILURE"]

# Hexadecimal-style node numbers: 0-9 and A-F, plus the lower-case "d" seen
# in real locations, which also means 13.
NODE_NO_LOWERCASE = {"d": 13}

# The 30 model inputs in the order the model takes them.
FEATURES = [
    "rack", "midplane", "node_type", "node_no", "control_IO", "jid", "uid", "type", "eventId",
    "channel_A", "channel_C", "channel_D", "channel_E", "channel_S",
    "component_APP", "component_BGLMASTER", "component_CMCS", "component_DISCOVERY",
    "component_HARDWARE", "component_KERNEL", "component_LINKCARD", "component_MMCS",
    "component_MONITOR", "component_SERV_NET",
    "level_ERROR", "level_FAILURE", "level_FATAL", "level_INFO", "level_SEVERE", "level_WARNING",
]

ORDINAL_FEATURES = ["rack", "midplane", "node_type", "node_no", "control_IO", "jid", "uid", "type"]
ONE_HOT_FEATURES = FEATURES[9:]

# Column order of the stored feature table (parsed_logs), which differs from
# the model order.
PARSED_LOGS_FEATURES = [
    "eventID", "rack", "midplane", "uid", "jid", "type", "node_type", "control_IO", "node_no",
    "channel_C", "channel_E", "channel_S", "channel_D", "channel_A",
    "component_KERNEL", "component_LINKCARD", "component_APP", "component_MMCS",
    "component_HARDWARE", "component_DISCOVERY", "component_CMCS", "component_BGLMASTER",
    "component_MONITOR", "component_SERV_NET",
    "level_INFO", "level_FATAL", "level_WARNING", "level_SEVERE", "level_ERROR", "level_FAILURE",
]

# The nine text fields of a structured line.
LINE_FIELDS = ["timestamp", "date", "node", "time", "nodeRepeat", "type", "component", "level", "content"]

# The ten columns of a stored event.
EVENT_COLUMNS = LINE_FIELDS + ["label"]

ALERT = "Alert"
NON_ALERT = "Non-alert"

EVENT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("node", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("nodeRepeat", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("label", T.StringType()),
])

STORED_EVENT_SCHEMA = T.StructType([T.StructField("id", T.LongType())] + EVENT_SCHEMA.fields)

# Rows as Spark's Kafka source delivers them (the captured topic table uses
# the kafka_ prefixed names for partition, offset and timestamp).
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

POSITION = ["kafka_partition", "kafka_offset"]
