SELECT
    topic,
    partition_no,
    count(*) AS messages,
    min(offset_no) AS first_offset,
    max(offset_no) AS last_offset,
    max(produced_at) AS last_produced_at
FROM topic_records
GROUP BY ALL
