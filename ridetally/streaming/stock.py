"""Track bike inventory per station from the stream of rides reported by bike locks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.operators.bikes import filter_valid_rides
from ridetally.operators.messages import JsonTopic
from ridetally.streaming.job import AggregationJob, PublishingJob

STATION_STOCK = JsonTopic(
    "station-stock-topic", "station string, bikes bigint", ("station",)
)


class StationStock(PublishingJob, AggregationJob):
    """Publish each station's bike count whenever it changes, and 0 for a new station with no bikes.

    A bike's location is the destination of its latest ride by start time, then record id. As a max aggregate, this is
    independent of arrival order and batch boundaries. Counts are updated incrementally from each batch's moved bikes.
    """

    def _aggregate(self, records: DataFrame) -> DataFrame:
        """Return one row per bike with its ``current`` ride, and one per station ``name`` with a null ``bike_no``."""
        bike_fields = "bike_no, NULL, struct(started, record_id, destination)"
        stack_expr = F.expr(
            f"stack(3, {bike_fields}, NULL, origin, NULL, NULL, destination, NULL)"
        )
        state_updates = filter_valid_rides(records).select(
            stack_expr.alias("bike_no", "name", "ride")
        )
        return state_updates.groupBy("bike_no", "name").agg(
            F.max("ride").alias("current")
        )

    def _hand_on(self, updated_rows: DataFrame, batch_id: int) -> None:
        locations_table = self._state_table(
            "places", "bike_no bigint, station string", ["bike_no"]
        )
        stock_table = self._state_table("stock", STATION_STOCK.fields, ["station"])
        new_locations = updated_rows.filter(F.col("bike_no").isNotNull()).selectExpr(
            "bike_no", "current.destination AS station"
        )
        previous_locations = locations_table.read(before=batch_id).join(
            new_locations, "bike_no", "left_semi"
        )
        deltas = new_locations.selectExpr("station", "1 AS step").union(
            previous_locations.selectExpr("station", "-1")
        )
        counts = (
            deltas.union(updated_rows.selectExpr("name", "0"))
            .filter(F.col("station").isNotNull())
            .groupBy("station")
            .agg(F.sum("step").alias("step"))
            .join(stock_table.read(before=batch_id), "station", "left")
            .filter("step != 0 OR bikes IS NULL")
            .selectExpr("station", "zeroifnull(bikes) + step AS bikes")
        )
        self.sink.publish(
            STATION_STOCK.encode(stock_table.upsert(counts, batch_id)), batch_id
        )
        locations_table.upsert(new_locations, batch_id)
