-- Both ends of every logged trip, under the date and station by which they are ranked.
SELECT partition_id, msg_offset, side, 2 * place + side AS moment, key_date AS date,
       [from_key, to_key][side + 1] AS station
FROM (SELECT *, unnest([0, 1]) AS side FROM ($logged_trips))
