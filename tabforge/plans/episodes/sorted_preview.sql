SELECT direction,
    (row_number() OVER (PARTITION BY direction ORDER BY sign * listening_time_minutes NULLS LAST, id))::INT AS place,
    id, podcast_name, episode_title, listening_time_minutes
FROM episodes_train, (VALUES ('asc', 1), ('desc', -1)) directions(direction, sign)
QUALIFY place <= 5
