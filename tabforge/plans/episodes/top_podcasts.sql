SELECT podcast_name, count(*) AS row_count,
    (row_number() OVER (ORDER BY row_count DESC, podcast_name))::INT AS place
FROM episodes_train WHERE podcast_name IS NOT NULL GROUP BY podcast_name QUALIFY place <= 20
