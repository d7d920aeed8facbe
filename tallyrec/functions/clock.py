"""Time batches: tumbling windows aligned to the Unix epoch, with inclusive start times."""

from pyspark.sql import Column
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from tallyrec.functions.numeric import floor_div


def batch_number(timestamp: Column, batch_seconds: int) -> Column:
    """Return the index of the batch containing ``timestamp``, counted from the epoch."""
    return floor_div(unix_seconds(timestamp), batch_seconds)


def batch_start(batch_index: Column, batch_seconds: int) -> Column:
    """Return the start timestamp of the given batch."""
    return timestamp_seconds(batch_index * batch_seconds)
