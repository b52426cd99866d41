-- uses: stream_ingest_ratings
SELECT *, round(rating * 10)::BIGINT AS tenths, delivered_at > rating_date + INTERVAL 14 DAY AS is_late
FROM stream_ingest_ratings
