"""Shared names, signal definitions and storage locations.

Every job in the package reads the same log envelope and produces the same two
datasets (history and latest state).  The names of their columns, the list of
signals a device can report and the place where jobs put their outputs live
here so that batch and streaming code agree on them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Signal:
    """One reported signal: the event name that carries it, the payload slot
    holding its reading, the reading's type and the state column it feeds."""

    name: str
    slot: str
    kind: str  # "double" or "int"; also "string" from a text slot
    column: str
    value_type: str  # type tag written on published events


# The four signals a vehicle reports, as named on the wire, with the payload
# slot that holds each reading and the state column it is stored in.
SIGNALS: tuple[Signal, ...] = (
    Signal("odometer", "float_value", "double", "odo", "0"),
    Signal("soc", "int_value", "int", "soc", "1"),
    Signal("speed", "int_value", "int", "speed", "1"),
    Signal("ignition_status", "int_value", "int", "ignition", "1"),
)

# The same with two more that some vehicles send: fault codes, as text, and tyre pressure.
WIDER_SIGNALS: tuple[Signal, ...] = (
    *SIGNALS,
    Signal("fault_code", "string_value", "string", "fault_code", "2"),
    Signal("tyre_pressure", "int_value", "int", "tyre_pressure", "1"),
)

# Fields of one raw event, in the order they are declared on the wire.
RAW_FIELDS = (
    "did",
    "timestamp",
    "name",
    "value_type",
    "float_value",
    "string_value",
    "int_value",
    "eventTime",
    "receivedTime",
)

# Columns of a stored history document; the first three form its business key.
HISTORY_COLUMNS = (
    "did",
    "timestamp",
    "sensor_name",
    "value_type",
    "string_value",
    "int_value",
    "float_value",
    "eventTime",
    "receivedTime",
    "dbIngestion_time",
)
HISTORY_KEY = ("did", "sensor_name", "timestamp")

# Partitions of a keyed output that a stream writes.
TOPIC_PARTITIONS = 64

# Retry policy of the state sink: attempts and pause between them.
STATE_WRITE_RETRIES = 5
STATE_WRITE_DELAY_MS = 750


def table_path(tables_dir: str, name: str) -> str:
    """Location of one exported table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Jobs write intermediate tables and default outputs below it, so that a
    lost executor never takes data with it.  A local session may do without one.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    # By default the warehouse is a folder of the driver's machine, which only a
    # local session's tasks can reach.
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/fleetpulse/{job}/{uuid.uuid4().hex}"
