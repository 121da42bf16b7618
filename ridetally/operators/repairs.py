"""Recover complete trips from malformed JSON messages without inferring or modifying any trip field."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.functions.durations import finite_or_null
from ridetally.operators.compaction import get_latest_per_key
from ridetally.operators.decoding import TRIP_FIELDS, decode_trips

# Matches a double-quoted string, or a single-quoted string that has the same meaning when double-quoted.
_QUOTED = r"""(?s)"((?:[^"\\]++|\\.)*+)"|'((?:[^'"\\]++|\\[^'])*+)'"""
_IGNORED_NON_NUMBER = (
    rf'("(?!(?:{"|".join(TRIP_FIELDS)})")\w++"\s*+:\s*+)[+-]?(?:NaN|Infinity)'
)


def repair_messages(rejects: DataFrame) -> DataFrame:
    """Return the quarantined messages that decode as trips after a single ``repair``, with the new ``msg_value``.

    Every repair is attempted and validated by the strict decoder. If several succeed, the first one listed is used.
    Repairs operate on the raw text to preserve trip fields verbatim; a bare NaN becomes null only in unused fields.
    Trips with a NaN or infinite duration are excluded because they would permanently corrupt their date's mean.
    """
    value = F.col("msg_value")
    repairs = {
        "unwrap_array": F.when(
            F.json_array_length(value) == 1, F.regexp_extract(value, r"(?s)\[(.*)\]", 1)
        ),
        "unwrap_string": F.when(
            value.rlike(r'\A\s*+"'), F.try_parse_json(value).try_cast("string")
        ),
        "drop_trailing_comma": F.regexp_replace(value, r",\s*+\}\s*+\z", "}"),
        "relax_syntax": F.regexp_replace(
            F.regexp_replace(value, _QUOTED, '"$1$2"'), _IGNORED_NON_NUMBER, "$1null"
        ),
    }
    candidates = F.array(
        *(
            F.struct(
                F.lit(-index).alias("preference"),
                F.lit(name).alias("repair"),
                repaired_value.alias("msg_value"),
            )
            for index, (name, repaired_value) in enumerate(repairs.items())
        )
    )
    key_cols = ["partition_id", "msg_offset"]
    trips = decode_trips(
        rejects.filter(F.col("reason") == "not_object").select(
            *key_cols, F.inline(candidates)
        )
    )
    valid_trips = trips.filter(
        F.col("duration").eqNullSafe(finite_or_null(F.col("duration")))
    )
    return get_latest_per_key(valid_trips, key_cols, ["preference"]).select(
        *key_cols, "repair", "msg_value"
    )
