SELECT
    slot_name, arg_min(sample_id, n) AS first_sample_id, min(updated_at) AS started_at,
    min(updated_at) FILTER (slot_size <= 262144) AS cleared_at,
    count(*) FILTER (slot_size > 262144) AS samples, max(slot_size) AS peak_bytes
FROM (
    SELECT
        *, row_number() OVER history AS n,
        count(*) FILTER (slot_size <= 262144) OVER history - (slot_size <= 262144)::INTEGER AS calm_samples_before
    FROM slot_samples
    WHERE slot_size IS NOT NULL
    WINDOW history AS (PARTITION BY slot_name ORDER BY updated_at, sample_id)
)
GROUP BY slot_name, calm_samples_before
HAVING samples > 0
