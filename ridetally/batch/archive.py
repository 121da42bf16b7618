"""Trip archive with one current row per trip id, initialized from the export and upserted from the stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.functions.log_order import LOG_ORDER, POSITION_TYPE, log_position
from ridetally.operators.compaction import get_latest_per_key
from ridetally.operators.decoding import TEXT_FIELDS, TRIP_FIELDS, decode_trips
from ridetally.sources.folders import Folder
from ridetally.sources.scratch import cached
from ridetally.sources.stores import VersionedTable

_TEXT_FIELDS_SCHEMA = ", ".join(f"{field} string" for field in TEXT_FIELDS)
# Ids are assigned sequentially, so a load touches only a few buckets of 65,536 ids and equally few table parts.
_ID_BUCKET_EXPR = "shiftright(trip_id, 16)"


class TripArchive:
    """Maintains the archive ``table`` and ``without_id``, which quarantines trips that have no id to match on.

    A row's ``action`` compares it with the export, regardless of how many loads have modified it: ``kept`` if it is
    only in the export, ``inserted`` if it is only in the stream, otherwise ``unchanged`` or ``updated``. Updated rows
    retain their original values in ``exported``. A row is only replaced by a message later in the log than its
    ``position``, so merges are idempotent.
    """

    def __init__(self, folder: Folder):
        schema = f"trip_id bigint, {_TEXT_FIELDS_SCHEMA}, action string, position {POSITION_TYPE}, exported struct<{_TEXT_FIELDS_SCHEMA}>"
        self.table = VersionedTable(
            folder / "trips",
            schema,
            ["trip_id"],
            cluster_by=_ID_BUCKET_EXPR,
            parts=16_384,
        )
        self.without_id = VersionedTable(
            folder / "without_id", f"origin string, {_TEXT_FIELDS_SCHEMA}", ["origin"]
        )

    def start_from_export(self, lines: DataFrame) -> None:
        """Overwrite the archive with the last export line for each trip id, without validation."""
        has_id = F.col("trip_id").isNotNull()
        latest_lines = get_latest_per_key(
            lines.filter(has_id), ["trip_id"], ["line_id"]
        ).select(*TRIP_FIELDS)
        null_metadata = {
            "position": F.lit(None).cast(POSITION_TYPE),
            "exported": F.lit(None).cast(f"struct<{_TEXT_FIELDS_SCHEMA}>"),
        }
        self.table.replace(
            latest_lines.withColumns({"action": F.lit("kept"), **null_metadata})
        )
        origin = F.concat(F.lit("line "), F.col("line_id").cast("string")).alias(
            "origin"
        )
        self.without_id.replace(lines.filter(~has_id).select(origin, *TEXT_FIELDS))

    def merge(self, records: DataFrame) -> None:
        """Upsert the latest message for each trip id, overwriting the whole row even where new values are null.

        Only the archive parts that contain ids from this load are read.
        """
        has_id = F.col("trip_id").isNotNull()
        exported = F.col("exported")
        origin = F.concat_ws(
            " ", F.lit("partition"), "partition_id", F.lit("offset"), "msg_offset"
        ).alias("origin")
        original_values = F.when(
            F.col("action").isin("kept", "unchanged"), F.struct(*TEXT_FIELDS)
        ).otherwise(exported)
        is_changed = exported != F.struct(*TEXT_FIELDS)
        action = (
            F.when(exported.isNull(), "inserted")
            .when(is_changed, "updated")
            .otherwise("unchanged")
        )
        with cached(decode_trips(records).select(*TRIP_FIELDS, *LOG_ORDER)) as trips:
            self.without_id.upsert(trips.filter(~has_id).select(origin, *TEXT_FIELDS))
            archived = self.table.read(near=trips.filter(has_id))
            self.table.upsert(
                get_latest_per_key(trips.filter(has_id), ["trip_id"])
                .join(
                    archived.select(
                        "trip_id", "position", original_values.alias("exported")
                    ),
                    "trip_id",
                    "left",
                )
                .filter(
                    F.col("position").isNull() | (log_position() > F.col("position"))
                )
                .withColumns(
                    {
                        "action": action,
                        "position": log_position(),
                        "exported": F.when(is_changed, exported),
                    }
                )
                .drop(*LOG_ORDER)
            )

    def read(self) -> DataFrame:
        """Return the current trips with their ``action``."""
        return self.table.read().drop("position", "exported")
