SELECT log_id, error_timestamp, flow_name, error_type, substring(error_message, 1, 120) AS message
FROM flow_log
WHERE error_type != 'info'
QUALIFY rank() OVER (ORDER BY error_timestamp DESC, log_id DESC) <= 10
