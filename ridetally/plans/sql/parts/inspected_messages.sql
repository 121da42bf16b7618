-- Every input message with its place in log order, its trip fields, and the reason if it is no trip.
WITH members AS (
    SELECT *, row_number() OVER (ORDER BY msg_time, partition_id, msg_offset) AS place,
           make_timestamp(epoch_us(msg_time)) AS arrived, $json_members
    FROM trip_messages
), fields AS (
    SELECT *,
           [nullif(written[list_position(names, field)], 'null') FOR field IN
               ['trip_id', 'start_time', 'end_time', 'tripduration', 'from_station_name', 'to_station_name']] AS raw,
           [if(value[1] = '"', value ->> '$$', value) FOR value IN raw] AS texts,
           [written[n] FOR n IN range(1, len(names) + 1) IF names[n] = 'trip_id'] AS raw_ids,
           [written[n] FOR n IN range(1, len(names) + 1) IF names[n] IN
               ('start_time', 'end_time', 'tripduration', 'from_station_name', 'to_station_name')] AS raw_texts,
           [regexp_replace(if(value[1] = '"', value ->> '$$', value), '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')
               FOR value IN raw_ids] AS id_texts
    FROM members
), named AS (
    SELECT *,
           [CASE WHEN regexp_full_match(id_texts[n], '[+-]?\d+') THEN try_cast(id_texts[n] AS BIGINT)
                 WHEN regexp_full_match(raw_ids[n], '-?\d+\.\d+') THEN try_cast(split_part(raw_ids[n], '.', 1) AS BIGINT)
                 WHEN regexp_matches(raw_ids[n], '^-?\d') THEN try_cast(trunc(try_cast(raw_ids[n] AS DOUBLE)) AS BIGINT)
            END FOR n IN range(1, len(raw_ids) + 1)] AS read_ids,
           read_ids[1] AS trip_id,
           texts[2] AS start_time, texts[3] AS end_time, texts[4] AS tripduration,
           texts[5] AS from_station_name, texts[6] AS to_station_name
    FROM fields
)
SELECT *, $trip_columns,
       CASE WHEN msg_value IS NULL THEN 'no_value'
            WHEN object = '' THEN 'not_object'
            WHEN list_bool_or([read_ids[n] IS NULL AND id_texts[n] NOT IN ('', 'null')
                               FOR n IN range(1, len(raw_ids) + 1)]) THEN 'bad_trip_id'
            WHEN list_bool_or([value[1] IN ('{', '[') FOR value IN raw_texts]) THEN 'nested_field'
            WHEN coalesce(length(start_time), 0) < 10 THEN 'no_date'
       END AS reason
FROM named
