"""The facility registry kept current from the change log read as a stream.

Each micro-batch appends its changes (de-duplicated by change_id) to a change log, then
re-folds the full history of only the facilities the batch touched, from the snapshot and
every logged change of those facilities, so a change that arrives late still takes effect in
(changed_at, change_id) order. The new state of the touched facilities is written to the
batch's folder of a state log; the current registry is the latest state per facility, or the
snapshot row for facilities never changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from bedcast.operators import registry as reg
from bedcast.schemas import FACILITY_CHANGES, FACILITY_REGISTRY

STATE_SCHEMA = StructType(FACILITY_REGISTRY.fields + [StructField("present", BooleanType())])
