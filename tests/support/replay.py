"""The application's rules applied one record at a time in plain Python, to check the distributed jobs against."""

import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

from ridetally.operators.decoding import TEXT_FIELDS

TRIM_CHARS = "".join(map(chr, range(33)))


class JsonNumber(str):
    """A JSON number as it was written."""


def _reject_constant(constant: str):
    raise ValueError(constant)


class JsonObject(dict):
    """A JSON object by the last value of each name, that remembers all its ``pairs``."""

    def __init__(self, pairs: list[tuple]):
        super().__init__(pairs)
        self.pairs = pairs


_DECODER = json.JSONDecoder(
    parse_int=JsonNumber,
    parse_float=JsonNumber,
    parse_constant=_reject_constant,
    object_pairs_hook=JsonObject,
)


def opening_object(text: str) -> dict | None:
    try:
        value, _ = _DECODER.raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_duration_text(text: str | None) -> float | None:
    text = (text or "").replace(",", "").strip(TRIM_CHARS)
    if re.fullmatch(r"[+-]?(NaN|Infinity)", text):
        return float(text)
    if match := re.fullmatch(
        r"([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?)[df]?", text.lower(), re.ASCII
    ):
        return float(match[1])
    if match := re.fullmatch(
        r"([+-]?0x([\da-f]+\.?[\da-f]*|\.[\da-f]+)p[+-]?\d+)[df]?",
        text.lower(),
        re.ASCII,
    ):
        try:
            return float.fromhex(match[1])
        except OverflowError:
            return float("-inf" if text.startswith("-") else "inf")
    return None


def _parse_trip_id(value) -> int | None:
    if value is None or (
        isinstance(value, str) and value.strip(TRIM_CHARS) in ("", "null")
    ):
        return None
    if isinstance(value, JsonNumber) or (
        isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value.strip(TRIM_CHARS))
    ):
        number = Decimal(value.strip(TRIM_CHARS))
        if -(2**63) - 1 < number < 2**63:
            return int(number)
    raise ValueError(value)


def decode(text: str | None) -> dict | str:
    """The six trip fields, or the reason why the text is no trip."""
    if text is None:
        return "no_value"
    members = opening_object(text)
    if members is None:
        return "not_object"
    try:
        ids = [
            None,
            *(
                _parse_trip_id(value)
                for name, value in members.pairs
                if name == "trip_id"
            ),
        ]
    except ValueError:
        return "bad_trip_id"
    if any(
        name in TEXT_FIELDS and isinstance(value, dict | list)
        for name, value in members.pairs
    ):
        return "nested_field"
    fields = {"trip_id": ids[-1]}
    for name in TEXT_FIELDS:
        value = members.get(name)
        fields[name] = (
            None
            if value is None
            else json.dumps(value) if isinstance(value, bool) else str(value)
        )
    return fields if len(fields["start_time"] or "") >= 10 else "no_date"


def decode_trips_in_log_order(records: list[dict]) -> list[dict]:
    """The accepted records in log order, with ``date``, ``duration`` and the two station names as ``ends``."""
    trips = []
    for record in sorted(
        records, key=lambda r: (r["msg_time"], r["partition_id"], r["msg_offset"])
    ):
        if isinstance(fields := decode(record["msg_value"]), dict):
            names = (fields["from_station_name"], fields["to_station_name"])
            ends = tuple("null" if name is None else name for name in names)
            date = fields["start_time"][:10]
            duration = parse_duration_text(fields["tripduration"])
            trips.append(
                {**record, **fields, "date": date, "duration": duration, "ends": ends}
            )
    return trips


class Replay:
    """Every update that the records cause, by changelog, and the ``final`` value of every topic and key."""

    def __init__(self, records: list[dict]):
        self.updates = defaultdict(list)
        self._final = {}
        self._durations = defaultdict(list)
        self._counts = Counter()
        self._leaders = {}
        self._traffic = defaultdict(Counter)
        for trip in decode_trips_in_log_order(records):
            self._apply(trip)

    @property
    def final(self) -> list[tuple]:
        """Rows of topic, key, averageDuration, trips, station and stations."""
        return [key + values for key, values in self._final.items()]

    def _publish(
        self, topic, key, average=None, trips=None, station=None, stations=None
    ):
        self._final[topic, key] = (average, trips, station, stations)

    def _apply(self, trip: dict) -> None:
        record, date = (trip["partition_id"], trip["msg_offset"]), trip["date"]
        if trip["duration"] is not None:
            self._durations[date].append(trip["duration"])
            average = sum(self._durations[date]) / len(self._durations[date])
            self._publish("avg-duration-topic-test3", date, average=average)
            self.updates["avg_duration_changelog"].append((*record, date, average))

        keys = [f"{date}|{name}" for name in trip["ends"]]
        self._counts.update((date, keys[0]))
        self._publish("trips-count-topic", date, trips=self._counts[date])
        self.updates["trips_count_changelog"].append(
            (*record, date, self._counts[date])
        )
        departures = self._counts[keys[0]]
        self._publish("station-count-topic", keys[0], trips=departures)
        self.updates["station_count_changelog"].append((*record, keys[0], departures))

        date, origin = keys[0].split("|", 1)
        former, to_beat = self._leaders.get(date, (None, 0))
        if departures > to_beat:
            self._leaders[date] = (origin, departures)
        leader, lead = self._leaders[date]
        self._publish("popular-station-topic", date, trips=lead, station=leader)
        self.updates["popular_station_changelog"].append(
            (*record, date, leader, lead, leader != former)
        )

        for side, key in enumerate(keys):
            self._traffic[date][key.split("|", 1)[1]] += 1
            busiest = [station for station, _ in self._traffic[date].most_common(3)]
            self._publish("top3-stations-topic", date, stations=busiest)
            self.updates["top_three_stations_changelog"].append(
                (*record, side, date, busiest)
            )
