SELECT request_id, len(faults) = 0 AS valid, faults FROM checked_requests
