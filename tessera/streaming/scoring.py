"""Score image files as they land in a folder.

The stream reads a binary file listing (path, modification_time, length,
content), scores each new file with the same selection, model and error rows
as a whole-folder run, and appends to a Parquet table. The file sink's commit
log and the stream checkpoint make each file scored exactly once across
restarts; a bad file becomes an error row, never a failed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..plans.scan import score_files


def start_scoring(listing_stream: DataFrame, folder: str, output: str, checkpoint: str, cut: float = 0.5, available_now: bool = True) -> StreamingQuery:
    """Append scored rows (filename, probability, prediction, status) for every new file."""
    scored = score_files(listing_stream, folder, cut)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output)
