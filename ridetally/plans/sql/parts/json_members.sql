-- The top-level fields of the object that msg_value opens with, last first: their names and their values as written.
regexp_extract(msg_value, '$json_object') AS object,
list_reverse([name ->> '$$' FOR name IN regexp_extract_all(object, '$json_member', 1)]) AS names,
list_reverse(regexp_extract_all(object, '$json_member', 2)) AS written
