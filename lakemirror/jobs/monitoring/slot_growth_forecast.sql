WITH kept AS (
    FROM slot_samples WHERE slot_size IS NOT NULL
    QUALIFY sample_id = max(sample_id) OVER (PARTITION BY slot_name, updated_at)
),
steps AS (SELECT *, slot_size >= lag(slot_size) OVER (PARTITION BY slot_name ORDER BY updated_at) AS goes_on FROM kept),
runs AS (
    SELECT *, max(updated_at) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY slot_name) AS since
    FROM steps QUALIFY updated_at >= since
)
SELECT
    slot_name, count(*) AS samples, arg_max(slot_size, updated_at) AS latest_bytes,
    CASE WHEN samples > 1 THEN regr_slope(slot_size, (epoch_us(updated_at) - epoch_us(since)) / 3.6e9) END
        AS bytes_per_hour,
    CASE WHEN bytes_per_hour > 0 THEN greatest((1073741824 - latest_bytes) / bytes_per_hour, 0) END AS hours_to_limit
FROM runs
GROUP BY slot_name
