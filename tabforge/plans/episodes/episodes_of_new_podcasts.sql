SELECT id, podcast_name, genre FROM episodes_test e
WHERE NOT EXISTS (
    FROM episodes_train known
    WHERE known.podcast_name IS NOT DISTINCT FROM e.podcast_name AND listening_time_minutes IS NOT NULL
)
